WITH r AS (SELECT DISTINCT ON (response_id) * FROM quote_polls WHERE error IS NULL AND last_price IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(last_price) OVER w IS NOT DISTINCT FROM last_price THEN 0 ELSE 1 END AS brk
  FROM r WINDOW w AS (PARTITION BY symbol ORDER BY observed_at, response_id)
), runs AS (
  SELECT *, sum(brk) OVER (PARTITION BY symbol ORDER BY observed_at, response_id ROWS UNBOUNDED PRECEDING) AS run_id FROM marked
)
SELECT symbol, min(observed_at) AS run_start, max(observed_at) AS run_end, count(*) AS responses, any_value(last_price) AS last_price
FROM runs GROUP BY symbol, run_id HAVING count(*) >= 3
