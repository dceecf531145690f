WITH r AS (SELECT DISTINCT ON (response_id) * FROM quote_polls),
ok AS (
  SELECT symbol, observed_at AS gap_start,
         lead(observed_at) OVER (PARTITION BY symbol ORDER BY observed_at, response_id) AS gap_end
  FROM r WHERE error IS NULL
), gaps AS (
  SELECT * FROM ok WHERE epoch_us(gap_end) - epoch_us(gap_start) > 900000000
)
SELECT g.symbol, g.gap_start, g.gap_end, (epoch_us(g.gap_end) - epoch_us(g.gap_start)) / 1000000.0 AS gap_seconds,
       (SELECT count(*) FROM r f WHERE f.error IS NOT NULL AND f.symbol = g.symbol
          AND f.observed_at > g.gap_start AND f.observed_at < g.gap_end) AS failed_between
FROM gaps g
