SELECT CAST(symbol AS BLOB) AS key, time, symbol, price, volume, high, low, change_52w FROM tick_store
WHERE time >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND time < TIMESTAMPTZ '2024-03-04 00:00:00+00'
