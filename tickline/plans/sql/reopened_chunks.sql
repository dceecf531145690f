WITH {message_checks},
late AS (
  SELECT (DATE '1970-01-01' + CAST(CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT) - (((CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT)) % 7 + 7) % 7) AS INTEGER)) AS chunk, count(*) AS late_ticks, count(DISTINCT symbol) AS symbols,
         min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
  FROM accepted WHERE (DATE '1970-01-01' + CAST(CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT) - (((CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT)) % 7 + 7) % 7) AS INTEGER)) <= DATE '2024-02-26' GROUP BY ALL
), stored AS (
  SELECT (DATE '1970-01-01' + CAST(CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT) - (((CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT)) % 7 + 7) % 7) AS INTEGER)) AS chunk, count(*) AS stored_rows FROM tick_store GROUP BY ALL
)
SELECT l.chunk, l.late_ticks, l.symbols, l.first_arrival, l.last_arrival, coalesce(s.stored_rows, 0) AS stored_rows
FROM late l LEFT JOIN stored s USING (chunk)
