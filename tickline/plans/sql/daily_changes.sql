-- Closing price of each symbol and UTC day, and its change since the previous day with one.
closes AS (
  SELECT symbol, (DATE '1970-01-01' + CAST(CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT) AS INTEGER)) AS day, last(price ORDER BY time, price) AS close
  FROM tick_store WHERE isfinite(price) AND price > 0 GROUP BY ALL
),
changes AS (
  SELECT *, close / previous_close - 1 AS change
  FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY day) AS previous_close FROM closes)
)
