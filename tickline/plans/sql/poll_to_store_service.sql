WITH r AS (SELECT DISTINCT ON (response_id) * FROM quote_polls),
sweeps AS (SELECT poll_id, min(observed_at) AS instant FROM r GROUP BY poll_id),
active AS (
  SELECT DISTINCT s.poll_id, w.symbol FROM sweeps s JOIN watchlist w
    ON w.added_at <= s.instant AND (w.removed_at IS NULL OR w.removed_at > s.instant)
),
answer AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY poll_id, symbol ORDER BY response_id) = 1),
answered AS (
  SELECT a.poll_id, a.symbol, x.observed_at, x.last_price, x.last_volume, x.day_high, x.day_low, x.year_change,
         CASE WHEN x.response_id IS NULL THEN 'unavailable' ELSE x.error END AS error
  FROM active a LEFT JOIN answer x USING (poll_id, symbol)
)
SELECT observed_at AS time, symbol, last_price AS price, last_volume AS volume,
       day_high AS high, day_low AS low, year_change AS change_52w, (DATE '1970-01-01' + CAST(CAST(floor(epoch_us(observed_at) / 86400000000.0) AS BIGINT) - (((CAST(floor(epoch_us(observed_at) / 86400000000.0) AS BIGINT)) % 7 + 7) % 7) AS INTEGER)) AS chunk
FROM answered WHERE error IS NULL
