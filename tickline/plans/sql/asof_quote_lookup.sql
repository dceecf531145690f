WITH {message_checks},
polls AS (SELECT DISTINCT ON (response_id) response_id, symbol, observed_at FROM quote_polls WHERE error IS NULL),
matched AS (
  SELECT p.response_id, p.symbol, p.observed_at, a.time AS tick_time, a.price AS tick_price,
         row_number() OVER (PARTITION BY p.response_id ORDER BY a.time DESC, a.price DESC NULLS LAST, a.volume DESC NULLS LAST,
                            a.high DESC NULLS LAST, a.low DESC NULLS LAST, a.change_52w DESC NULLS LAST) AS rn
  FROM polls p LEFT JOIN accepted a ON a.symbol = p.symbol AND a.time <= p.observed_at
)
SELECT response_id, symbol, observed_at, tick_time, tick_price FROM matched WHERE rn = 1
