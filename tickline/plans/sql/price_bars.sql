WITH ticks AS (
  SELECT symbol, time, price, to_timestamp(floor(epoch_us(time) / 300000000.0) * 300) AS bucket_start
  FROM tick_store WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)
)
SELECT symbol, bucket_start, arg_min(price, (time, price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (time, price)) AS close, count(*) AS ticks
FROM ticks GROUP BY ALL
