WITH hours AS (
  SELECT symbol, date_trunc('hour', time) AS hour_start, last(price ORDER BY time, price) AS price
  FROM tick_store WHERE isfinite(price) GROUP BY ALL
), grid AS (
  SELECT symbol, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM hours GROUP BY symbol
)
SELECT g.symbol, g.hour_start,
       last_value(h.price IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.hour_start) AS price, h.price IS NULL AS filled
FROM grid g LEFT JOIN hours h ON h.symbol = g.symbol AND h.hour_start = g.hour_start
