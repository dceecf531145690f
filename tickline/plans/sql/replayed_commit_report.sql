SELECT query_id, batch_id, topic, "partition", count(*) AS commits,
       min(start_offset) = max(start_offset) AND min(end_offset) = max(end_offset) AS same_range,
       min(committed_at) AS first_committed_at, max(committed_at) AS last_committed_at
FROM offset_commits GROUP BY ALL HAVING count(*) > 1
