WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM tick_topic),
hourly AS (
  SELECT topic, "partition", to_timestamp(floor(epoch_us("timestamp") / 3600000000.0) * 3600) AS hour_start,
         count(*) AS records, sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS bytes
  FROM recs GROUP BY ALL
)
SELECT *, records / sum(records) OVER (PARTITION BY topic, hour_start) AS share FROM hourly
