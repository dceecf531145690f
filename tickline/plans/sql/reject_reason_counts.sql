WITH {message_checks}
SELECT topic, coalesce(reject_reason, 'accepted') AS reason, count(*) AS records
FROM distinct_checked GROUP BY ALL
