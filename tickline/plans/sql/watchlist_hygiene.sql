WITH flagged AS (
  SELECT entry_id, list_name, symbol, list_sort(list_filter([
    CASE WHEN symbol IS NULL OR regexp_full_match(symbol, '\s*') THEN 'empty' END,
    CASE WHEN regexp_matches(symbol, '\p{Ll}') THEN 'lower_case' END,
    CASE WHEN regexp_matches(symbol, '^\s|\s$') THEN 'padded' END,
    CASE WHEN entry_id > min(entry_id) OVER (PARTITION BY list_name, symbol) THEN 'repeated' END
  ], lambda x: x IS NOT NULL)) AS issues
  FROM watchlist
)
SELECT * FROM flagged WHERE len(issues) > 0
