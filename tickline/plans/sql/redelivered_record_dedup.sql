SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value, "timestamp", timestamp_type
FROM tick_topic
