SELECT symbol, time, count(*) AS rows,
       count(DISTINCT {'p': price, 'v': volume, 'h': high, 'l': low, 'c': change_52w}) AS versions
FROM tick_store GROUP BY ALL HAVING count(*) > 1
