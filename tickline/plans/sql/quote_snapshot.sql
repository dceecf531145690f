WITH active AS (
  SELECT DISTINCT symbol FROM watchlist
  WHERE added_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2024-04-01 00:00:00+00')
), r AS (
  SELECT DISTINCT ON (response_id) * FROM quote_polls WHERE observed_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
), best AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY observed_at DESC, response_id DESC) = 1
)
SELECT a.symbol, b.observed_at, b.last_price, b.last_volume, b.day_high, b.day_low, b.year_change,
       CASE WHEN b.response_id IS NULL THEN 'unavailable' ELSE b.error END AS error
FROM active a LEFT JOIN best b USING (symbol)
