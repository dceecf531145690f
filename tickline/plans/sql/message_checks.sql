-- Decoding, conforming and validating topic records, restated in DuckDB SQL.
-- Bare NaN/Infinity tokens are quoted first because DuckDB's JSON reader rejects them.
records AS (
  SELECT topic, "partition", "offset", key, value, "timestamp", timestamp_type,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
  FROM tick_topic
),
prepped AS (
  SELECT *, regexp_replace(txt, '(:\s*)(-?Infinity|NaN)(\s*[,}])', '\1"\2"\3', 'g') AS jtxt FROM records
),
parsed AS (
  SELECT *,
         coalesce(CASE WHEN json_valid(jtxt) THEN json_type(jtxt) = 'OBJECT'
                       AND starts_with(trim(jtxt), '{') AND ends_with(trim(jtxt), '}') END, false) AS is_obj
  FROM prepped
),
typed AS (
  SELECT *, CASE WHEN is_obj THEN jtxt::JSON END AS j FROM parsed
),
decoded AS (
  SELECT topic, "partition", "offset", key, value, "timestamp", timestamp_type,
    CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS ts_text,
    coalesce(json_type(j, '$.timestamp') NOT IN ('NULL'), false) AS ts_present,
    CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.price') AS DOUBLE)
         WHEN json_extract_string(j, '$.price') IN ('NaN', 'Infinity', '-Infinity') AND json_type(j, '$.price') = 'VARCHAR' THEN CAST(json_extract_string(j, '$.price') AS DOUBLE) END AS price,
    CASE WHEN json_type(j, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.volume') AS DOUBLE)
         WHEN json_extract_string(j, '$.volume') IN ('NaN', 'Infinity', '-Infinity') AND json_type(j, '$.volume') = 'VARCHAR' THEN CAST(json_extract_string(j, '$.volume') AS DOUBLE) END AS volume,
    CASE WHEN json_type(j, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.high') AS DOUBLE)
         WHEN json_extract_string(j, '$.high') IN ('NaN', 'Infinity', '-Infinity') AND json_type(j, '$.high') = 'VARCHAR' THEN CAST(json_extract_string(j, '$.high') AS DOUBLE) END AS high,
    CASE WHEN json_type(j, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.low') AS DOUBLE)
         WHEN json_extract_string(j, '$.low') IN ('NaN', 'Infinity', '-Infinity') AND json_type(j, '$.low') = 'VARCHAR' THEN CAST(json_extract_string(j, '$.low') AS DOUBLE) END AS low,
    CASE WHEN json_type(j, '$."52week_change"') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$."52week_change"') AS DOUBLE)
         WHEN json_extract_string(j, '$."52week_change"') IN ('NaN', 'Infinity', '-Infinity') AND json_type(j, '$."52week_change"') = 'VARCHAR' THEN CAST(json_extract_string(j, '$."52week_change"') AS DOUBLE) END AS w52_a,
    CASE WHEN json_type(j, '$._52WeekChange') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$._52WeekChange') AS DOUBLE)
         WHEN json_extract_string(j, '$._52WeekChange') IN ('NaN', 'Infinity', '-Infinity') AND json_type(j, '$._52WeekChange') = 'VARCHAR' THEN CAST(json_extract_string(j, '$._52WeekChange') AS DOUBLE) END AS w52_b,
    CASE WHEN json_type(j, '$.change_percent') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.change_percent') AS DOUBLE)
         WHEN json_extract_string(j, '$.change_percent') IN ('NaN', 'Infinity', '-Infinity') AND json_type(j, '$.change_percent') = 'VARCHAR' THEN CAST(json_extract_string(j, '$.change_percent') AS DOUBLE) END AS w52_c,
    NOT is_obj AS malformed
  FROM typed
),
ts_parts AS (
  SELECT *,
    regexp_extract(ts_text, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?$',
                   ['d', 'hh', 'mi', 'ss', 'frac', 'tz']) AS p
  FROM decoded
),
conformed AS (
  SELECT topic, "partition", "offset", key, value, "timestamp", timestamp_type, symbol, ts_text, ts_present,
    price, volume, high, low, w52_a, w52_b, w52_c, malformed,
    CASE WHEN p.d <> '' AND TRY_CAST(p.hh AS INT) < 24 AND TRY_CAST(p.mi AS INT) < 60 AND coalesce(TRY_CAST(nullif(p.ss, '') AS INT), 0) < 60
         THEN try_cast(p.d || ' ' || p.hh || ':' || p.mi || ':' || coalesce(nullif(p.ss, ''), '00') || p.frac
                       || CASE WHEN p.tz IN ('', 'Z') THEN '+00:00' ELSE p.tz END AS TIMESTAMPTZ) END AS time,
    coalesce(w52_a, w52_b, w52_c) AS change_52w
  FROM ts_parts
),
checked AS (
  SELECT *,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
         WHEN malformed THEN 'malformed'
         WHEN NOT ts_present THEN 'missing_time'
         WHEN time IS NULL THEN 'bad_time'
         WHEN symbol IS NULL THEN 'missing_symbol' END AS reject_reason
  FROM conformed
),
distinct_checked AS (
  SELECT * FROM checked QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
),
accepted AS (
  SELECT * FROM distinct_checked WHERE topic = 'quote_ticks' AND reject_reason IS NULL
)
