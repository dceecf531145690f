WITH {message_checks},
ticks AS (
  SELECT symbol, time, price, volume FROM tick_store UNION ALL SELECT symbol, time, price, volume FROM accepted
)
SELECT symbol, (DATE '1970-01-01' + CAST(CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT) AS INTEGER)) AS day, count(*) AS ticks, first(price ORDER BY time, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY time, price) AS close, max(volume) FILTER (isfinite(volume)) AS volume
FROM ticks WHERE isfinite(price) GROUP BY symbol, day
