WITH {message_checks},
batch_ranges AS (SELECT DISTINCT query_id, batch_id, "partition", start_offset, end_offset FROM offset_commits WHERE topic = 'quote_ticks'),
in_batch AS (
  SELECT DISTINCT b.query_id, b.batch_id, c."partition", c."offset", c.reject_reason, c.time
  FROM batch_ranges b JOIN distinct_checked c
    ON c.topic = 'quote_ticks' AND c."partition" = b."partition" AND c."offset" >= b.start_offset AND c."offset" < b.end_offset
)
SELECT o.query_id, o.batch_id,
       count(i."offset") AS records,
       count(i."offset") FILTER (WHERE i.reject_reason IS NOT NULL) AS rejected,
       min(i.time) FILTER (WHERE i.reject_reason IS NULL) AS first_time,
       max(i.time) FILTER (WHERE i.reject_reason IS NULL) AS last_time
FROM (SELECT DISTINCT query_id, batch_id FROM offset_commits) o
LEFT JOIN in_batch i USING (query_id, batch_id)
GROUP BY o.query_id, o.batch_id
