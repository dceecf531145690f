WITH {message_checks},
numbers AS (
  SELECT DISTINCT topic, "partition", "offset",
         CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.timestamp') AS HUGEINT) END AS seconds
  FROM typed
),
repaired AS (
  SELECT "partition", "offset", price, volume, high, low, change_52w, coalesce(symbol, decode(key)) AS symbol,
         coalesce(time, CASE WHEN seconds BETWEEN 0 AND 253402300799 THEN to_timestamp(CAST(seconds AS BIGINT)) END) AS time
  FROM distinct_checked JOIN numbers USING (topic, "partition", "offset")
  WHERE topic = 'quote_ticks' AND reject_reason IN ('missing_time', 'bad_time', 'missing_symbol')
)
SELECT "partition", "offset", time, symbol, price, volume, high, low, change_52w, (DATE '1970-01-01' + CAST(CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT) - (((CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT)) % 7 + 7) % 7) AS INTEGER)) AS chunk
FROM repaired WHERE time IS NOT NULL AND symbol IS NOT NULL
