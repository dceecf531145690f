WITH {message_checks}
SELECT time, symbol, price, volume, high, low, change_52w, (DATE '1970-01-01' + CAST(CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT) - (((CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT)) % 7 + 7) % 7) AS INTEGER)) AS chunk FROM accepted
