WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM tick_topic)
SELECT topic, min({'p': "partition", 'o': "offset"}).p AS first_partition, min({'p': "partition", 'o': "offset"}).o AS first_offset,
       count(*) AS sends, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM recs WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY topic, value HAVING count(*) >= 2
