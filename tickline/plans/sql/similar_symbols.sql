WITH {daily_changes},
moves AS (SELECT symbol, day, change FROM changes WHERE previous_close IS NOT NULL),
pairs AS (
  SELECT a.symbol, b.symbol AS other, count(*) AS days, corr(a.change, b.change) AS correlation
  FROM moves a JOIN moves b ON a.day = b.day AND a.symbol <> b.symbol
  GROUP BY ALL
  HAVING count(*) >= 20 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
)
SELECT symbol, CAST(row_number() OVER w AS INTEGER) AS rank, other, days, correlation
FROM pairs WHERE isfinite(correlation)
WINDOW w AS (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, encode(other)) QUALIFY rank <= 5
