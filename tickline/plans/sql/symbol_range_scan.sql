WITH top2 AS (SELECT symbol FROM tick_store GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 2)
SELECT time, symbol, price, volume, high, low, change_52w FROM tick_store
WHERE symbol IN (SELECT symbol FROM top2)
  AND time >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND time < TIMESTAMPTZ '2024-02-01 00:00:00+00'
ORDER BY time DESC
