-- Each dataset's current open issues per check.
SELECT dataset_path, check_name, count(*) AS issue_count, sum(affected_rows)::BIGINT affected_rows,
       count(DISTINCT source_file) FILTER (source_file <> '') AS files,
       ['critical', 'warning', 'info'][min(severity_rank)] AS worst_severity
FROM {{current_issues}} WHERE status IN ('fail', 'warn') GROUP BY dataset_path, check_name
