WITH {message_checks}
SELECT time, symbol, price, volume, high, low, change_52w FROM accepted
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC, price DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, change_52w DESC NULLS LAST) = 1
