SELECT DISTINCT ON ("partition", "offset") "partition", "offset", key, value, "timestamp"
FROM tick_topic WHERE topic = 'quote_ticks'
