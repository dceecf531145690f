SELECT DISTINCT ON (response_id) response_id, observed_at AS time, symbol, last_price AS price,
       last_volume AS volume, day_high AS high, day_low AS low, year_change AS change_52w
FROM quote_polls WHERE error IS NULL
