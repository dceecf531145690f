WITH {message_checks},
polls AS (
  SELECT symbol, (DATE '1970-01-01' + CAST(CAST(floor(epoch_us(observed_at) / 86400000000.0) AS BIGINT) AS INTEGER)) AS day, count(*) AS polls_ok
  FROM (SELECT DISTINCT ON (response_id) * FROM quote_polls) WHERE error IS NULL GROUP BY ALL
), ticks AS (
  SELECT symbol, (DATE '1970-01-01' + CAST(CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT) AS INTEGER)) AS day, count(*) AS ticks FROM accepted GROUP BY ALL
)
SELECT coalesce(p.symbol, t.symbol) AS symbol, coalesce(p.day, t.day) AS day,
       coalesce(polls_ok, 0) AS polls_ok, coalesce(ticks, 0) AS ticks, coalesce(ticks, 0) - coalesce(polls_ok, 0) AS diff
FROM polls p FULL JOIN ticks t ON p.symbol = t.symbol AND p.day = t.day
