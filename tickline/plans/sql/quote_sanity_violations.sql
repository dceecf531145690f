SELECT time, symbol, price, volume, high, low, change_52w, violation FROM (
  SELECT *, CASE
    WHEN regexp_full_match(symbol, '\s*') THEN 'empty_symbol'
    WHEN coalesce(isnan(price) OR isinf(price), false) OR coalesce(isnan(volume) OR isinf(volume), false)
      OR coalesce(isnan(high) OR isinf(high), false) OR coalesce(isnan(low) OR isinf(low), false)
      OR coalesce(isnan(change_52w) OR isinf(change_52w), false) THEN 'non_finite'
    WHEN coalesce(price < 0, false) OR coalesce(volume < 0, false) THEN 'negative'
    WHEN coalesce(high < low, false) THEN 'high_below_low'
    WHEN price IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND (price < low OR price > high) THEN 'price_outside_range' END AS violation
  FROM tick_store
) WHERE violation IS NOT NULL
