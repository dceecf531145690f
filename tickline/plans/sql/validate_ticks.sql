WITH {message_checks}
SELECT "partition", "offset", reject_reason FROM distinct_checked WHERE topic = 'quote_ticks'
