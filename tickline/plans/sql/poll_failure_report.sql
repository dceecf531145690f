WITH r AS (SELECT DISTINCT ON (response_id) * FROM quote_polls)
SELECT symbol, count(*) AS polls, count(*) FILTER (WHERE error IS NOT NULL) AS failures,
       count(*) FILTER (WHERE error IS NOT NULL) / count(*) AS failure_rate,
       max(observed_at) FILTER (WHERE error IS NOT NULL) AS last_failure_at,
       arg_max(error, (observed_at, response_id)) FILTER (WHERE error IS NOT NULL) AS last_error
FROM r GROUP BY ALL
