-- The issue log per day and check, once the month's closing run is recorded in it.
WITH history AS (
    SELECT * FROM issue_log WHERE run_id <> 'march-close'
    UNION ALL BY NAME
    SELECT *, 'march-close' run_id, TIMESTAMP '2025-04-10 03:00' run_timestamp FROM {{all_issues}}
)
SELECT run_timestamp::DATE AS run_date, check_name, count(DISTINCT run_id) AS runs,
       count(*) AS issue_rows, count(*) FILTER (status IN ('fail', 'warn')) AS open_issues,
       sum(affected_rows)::BIGINT AS affected_rows
FROM history GROUP BY ALL
