SELECT symbol, (DATE '1970-01-01' + CAST(CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT) AS INTEGER)) AS day, time AS last_time, price AS close, high, low, volume, change_52w
FROM tick_store
QUALIFY row_number() OVER (PARTITION BY symbol, (DATE '1970-01-01' + CAST(CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT) AS INTEGER)) ORDER BY time DESC, price DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, change_52w DESC NULLS LAST) = 1
