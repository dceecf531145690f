WITH {message_checks}
SELECT "partition", "offset", value, reject_reason FROM distinct_checked
WHERE topic = 'quote_ticks' AND reject_reason IS NOT NULL
