SELECT (DATE '1970-01-01' + CAST(CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT) - (((CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT)) % 7 + 7) % 7) AS INTEGER)) AS chunk, count(*) AS rows, min(time) AS min_time, max(time) AS max_time
FROM tick_store GROUP BY ALL
