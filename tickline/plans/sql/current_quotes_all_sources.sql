WITH {message_checks},
candidates AS (
  SELECT time, symbol, price, volume, high, low, change_52w, 'store' AS source FROM tick_store
  UNION ALL SELECT time, symbol, price, volume, high, low, change_52w, 'topic' AS source FROM accepted
)
SELECT time, symbol, price, volume, high, low, change_52w, source FROM candidates
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC, price DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, change_52w DESC NULLS LAST, source DESC) = 1
