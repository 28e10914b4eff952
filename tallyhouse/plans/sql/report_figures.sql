-- What the quality reports of the raw orders and files hold.
SELECT count(*) AS total_checks, count(*) FILTER (severity = 'critical') AS critical_issues,
       count(*) FILTER (severity = 'warning') AS warning_issues,
       count(*) FILTER (severity = 'info') AS info_issues,
       CASE WHEN critical_issues > 0 THEN 'critical' WHEN bool_or(status <> 'pass') THEN 'warning'
            ELSE 'pass' END AS overall_status,
       count(*) AS csv_rows, sum(affected_rows)::BIGINT AS csv_affected_rows
FROM {{all_issues}}
