WITH ticks AS (
  SELECT symbol, time, volume, to_timestamp(floor(epoch_us(time) / 3600000000.0) * 3600) AS hour_start
  FROM tick_store WHERE volume IS NOT NULL AND NOT isnan(volume) AND NOT isinf(volume)
), hourly AS (
  SELECT symbol, hour_start, arg_max(volume, (time, volume)) AS end_volume FROM ticks GROUP BY ALL
)
SELECT symbol, hour_start, end_volume,
       end_volume - coalesce(lag(end_volume) OVER (PARTITION BY symbol, (DATE '1970-01-01' + CAST(CAST(floor(epoch_us(hour_start) / 86400000000.0) AS BIGINT) AS INTEGER)) ORDER BY hour_start), 0) AS traded
FROM hourly
