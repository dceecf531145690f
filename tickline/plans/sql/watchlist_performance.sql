WITH {daily_changes},
held AS (
  SELECT DISTINCT w.list_name, c.day, c.symbol, c.change
  FROM watchlist w JOIN changes c ON c.symbol = w.symbol AND c.change IS NOT NULL
   AND w.added_at <= CAST(c.day AS TIMESTAMPTZ) AND (w.removed_at IS NULL OR w.removed_at > CAST(c.day AS TIMESTAMPTZ))
)
SELECT list_name, day, count(*) AS members, avg(change) AS mean_change FROM held GROUP BY ALL
