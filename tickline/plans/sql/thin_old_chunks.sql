WITH dated AS (
  SELECT time, symbol, price, volume, high, low, change_52w, CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT) AS day FROM tick_store
),
chunked AS (
  SELECT * EXCLUDE (day), (DATE '1970-01-01' + CAST(day - ((day % 7 + 7) % 7) AS INTEGER)) AS chunk FROM dated
)
SELECT * FROM chunked WHERE chunk + 7 > DATE '2024-01-01'
UNION ALL
SELECT * FROM (
  SELECT * FROM chunked WHERE chunk + 7 <= DATE '2024-01-01'
  QUALIFY row_number() OVER (
    PARTITION BY symbol, floor(epoch_us(time) / 3600000000.0)
    ORDER BY time DESC, price DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, change_52w DESC NULLS LAST) = 1
)
