WITH {message_checks}
SELECT topic, CASE WHEN w52_a IS NOT NULL THEN '52week_change' WHEN w52_b IS NOT NULL THEN '_52WeekChange'
                   WHEN w52_c IS NOT NULL THEN 'change_percent' ELSE 'none' END AS field, count(*) AS records
FROM distinct_checked WHERE reject_reason IS NULL GROUP BY ALL
