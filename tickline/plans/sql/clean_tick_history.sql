WITH sent AS (
  WITH {message_checks}
  SELECT time, symbol, price, volume, high, low, change_52w FROM distinct_checked WHERE reject_reason IS NULL
),
polled AS (
  WITH {poll_message_checks}
  SELECT time, symbol, price, volume, high, low, change_52w FROM distinct_checked WHERE reject_reason IS NULL
),
ticks AS (
  SELECT time, symbol, price, volume, high, low, change_52w FROM tick_store
  UNION ALL SELECT * FROM sent
  UNION ALL SELECT * FROM polled
),
named AS (
  SELECT * REPLACE (translate(regexp_replace(symbol, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                              'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS symbol)
  FROM ticks
),
sane AS (
  SELECT * FROM named
  WHERE symbol <> ''
    AND coalesce(isfinite(price), true) AND coalesce(isfinite(volume), true) AND coalesce(isfinite(high), true)
    AND coalesce(isfinite(low), true) AND coalesce(isfinite(change_52w), true)
    AND coalesce(price >= 0, true) AND coalesce(volume >= 0, true) AND coalesce(high >= low, true)
    AND (price IS NULL OR high IS NULL OR low IS NULL OR price BETWEEN low AND high)
)
SELECT time, symbol, price, volume, high, low, change_52w,
  (DATE '1970-01-01' + CAST(CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT) - (((CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT)) % 7 + 7) % 7) AS INTEGER)) AS chunk,
  count(*) OVER (PARTITION BY symbol, time) AS copies
FROM sane
QUALIFY row_number() OVER (
  PARTITION BY symbol, time
  ORDER BY (price IS NULL)::INT + (volume IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT + (change_52w IS NULL)::INT,
    price DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, change_52w DESC NULLS LAST) = 1
