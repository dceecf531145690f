SELECT symbol, count(*) AS ticks, min(time) AS first_time, max(time) AS last_time,
       count(DISTINCT (DATE '1970-01-01' + CAST(CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT) AS INTEGER))) AS days,
       count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)) AS priced
FROM tick_store GROUP BY ALL
