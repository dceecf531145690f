WITH {message_checks}
SELECT "partition", "offset", ts_text, time FROM conformed WHERE topic = 'quote_ticks'
