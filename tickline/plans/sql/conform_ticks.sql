WITH {message_checks}
SELECT "partition", "offset", time, symbol, price, volume, high, low, change_52w FROM conformed WHERE topic = 'quote_ticks'
