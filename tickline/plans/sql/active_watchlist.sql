SELECT symbol, list_sort(list(DISTINCT list_name)) AS lists, count(*) AS entries
FROM watchlist
WHERE added_at <= TIMESTAMPTZ '2024-03-04 00:00:00+00' AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2024-03-04 00:00:00+00')
GROUP BY symbol
