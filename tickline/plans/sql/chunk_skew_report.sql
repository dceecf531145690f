WITH per_symbol AS (
  SELECT (DATE '1970-01-01' + CAST(CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT) - (((CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT)) % 7 + 7) % 7) AS INTEGER)) AS chunk, symbol, count(*) AS n FROM tick_store GROUP BY ALL
)
SELECT chunk, sum(n) AS rows, count(*) AS symbols, arg_min(symbol, (-n, symbol)) AS top_symbol,
       max(n) / sum(n) AS top_share
FROM per_symbol GROUP BY chunk
