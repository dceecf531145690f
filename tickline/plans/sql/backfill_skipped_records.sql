WITH {message_checks},
commits AS (SELECT * FROM offset_commits WHERE topic = 'quote_ticks'),
reached AS (SELECT query_id, "partition", max(end_offset) AS reached FROM commits GROUP BY ALL)
SELECT r.query_id, a."partition", a."offset", time, symbol, price, volume, high, low, change_52w, (DATE '1970-01-01' + CAST(CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT) - (((CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT)) % 7 + 7) % 7) AS INTEGER)) AS chunk
FROM accepted a JOIN reached r ON r."partition" = a."partition" AND a."offset" < r.reached
ANTI JOIN commits c ON c.query_id = r.query_id AND c."partition" = a."partition" AND a."offset" >= c.start_offset AND a."offset" < c.end_offset
