WITH {daily_changes},
peaks AS (SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY day) AS peak FROM changes),
worst AS (
  SELECT symbol, day, peak, close / peak - 1 AS depth FROM peaks
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY close / peak - 1, day) = 1
)
SELECT c.symbol, count(change) AS days, stddev_samp(change) AS volatility, any_value(depth) AS max_drawdown,
       CASE WHEN any_value(depth) < 0 THEN min(c.day) FILTER (c.close = w.peak) END AS peak_day,
       CASE WHEN any_value(depth) < 0 THEN any_value(w.day) END AS trough_day
FROM changes c JOIN worst w USING (symbol) GROUP BY c.symbol HAVING count(change) > 0
