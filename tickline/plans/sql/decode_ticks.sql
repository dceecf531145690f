WITH {message_checks}
SELECT "partition", "offset", symbol, ts_text, price, volume, high, low, w52_a, w52_b, w52_c, malformed
FROM decoded WHERE topic = 'quote_ticks'
