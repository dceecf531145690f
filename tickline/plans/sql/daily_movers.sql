WITH {daily_changes},
sided AS (SELECT *, CASE WHEN change > 0 THEN 'gain' ELSE 'loss' END AS side FROM changes WHERE change <> 0)
SELECT day, side, CAST(row_number() OVER w AS INTEGER) AS rank, symbol, previous_close, close, change
FROM sided WINDOW w AS (PARTITION BY day, side ORDER BY abs(change) DESC, encode(symbol)) QUALIFY rank <= 10
