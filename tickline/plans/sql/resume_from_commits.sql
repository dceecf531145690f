WITH q AS (SELECT min(query_id) AS qid FROM offset_commits),
resume AS (
  SELECT "partition", max(end_offset) AS resume_offset FROM offset_commits, q
  WHERE query_id = q.qid AND topic = 'quote_ticks' GROUP BY ALL
),
recs AS (SELECT DISTINCT ON ("partition", "offset") * FROM tick_topic WHERE topic = 'quote_ticks')
SELECT r."partition", r."offset", r.key, r.value, r."timestamp"
FROM recs r LEFT JOIN resume s USING ("partition")
WHERE s.resume_offset IS NULL OR r."offset" >= s.resume_offset
