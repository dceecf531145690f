WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM tick_topic)
SELECT topic, "partition", count(*) AS records,
       sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS bytes,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM recs GROUP BY ALL
