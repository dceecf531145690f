SELECT CAST(symbol AS BLOB) AS key, time, symbol, price, volume, high, low, change_52w FROM tick_store
