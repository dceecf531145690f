WITH {message_checks}
SELECT "partition", "offset", symbol, time, "timestamp" AS arrived,
       (epoch_us("timestamp") - epoch_us(time)) / 1000000.0 AS delay_seconds, (DATE '1970-01-01' + CAST(CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT) - (((CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT)) % 7 + 7) % 7) AS INTEGER)) AS chunk
FROM accepted WHERE epoch_us("timestamp") - epoch_us(time) > 3600000000
