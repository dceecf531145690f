WITH committed AS (
  SELECT query_id, topic, "partition", max(end_offset) AS committed_offset FROM offset_commits GROUP BY ALL
), log_end AS (
  SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM tick_topic GROUP BY ALL
)
SELECT c.query_id, c.topic, c."partition", c.committed_offset, l.log_end_offset, l.log_end_offset - c.committed_offset AS lag
FROM committed c LEFT JOIN log_end l USING (topic, "partition")
