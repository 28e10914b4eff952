-- Issue counts, status and badge of every logged run.
SELECT dataset_path, run_timestamp, run_id, count(*) AS total_checks,
       count(*) FILTER (is_open AND severity = 'critical') AS critical_issues,
       count(*) FILTER (is_open AND severity = 'warning') AS warning_issues,
       count(*) FILTER (severity = 'info') AS info_issues,
       count(*) FILTER (status = 'pass') AS passed,
       CASE WHEN critical_issues > 0 THEN 'critical' WHEN bool_or(is_open) THEN 'warning'
            ELSE 'pass' END AS overall_status,
       CASE WHEN critical_issues > 0 THEN 'CRITICAL' WHEN warning_issues > 0 THEN 'WARNING'
            ELSE 'PASS' END AS badge
FROM (SELECT *, status IN ('fail', 'warn') AS is_open FROM issue_log)
GROUP BY dataset_path, run_timestamp, run_id
