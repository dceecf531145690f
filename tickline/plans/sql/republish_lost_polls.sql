WITH {poll_message_checks},
polls AS (SELECT DISTINCT ON (response_id) * FROM quote_polls WHERE error IS NULL)
SELECT CAST(p.symbol AS BLOB) AS key, observed_at AS time, p.symbol, last_price AS price, last_volume AS volume,
       day_high AS high, day_low AS low, year_change AS change_52w
FROM polls p ANTI JOIN (SELECT symbol, time FROM checked WHERE reject_reason IS NULL) t ON t.symbol = p.symbol AND t.time = p.observed_at
