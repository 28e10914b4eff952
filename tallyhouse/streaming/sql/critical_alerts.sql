-- One alert per logged run with critical issues.
SELECT dataset_path, run_timestamp, run_id, count(*) AS critical_issues,
       sum(affected_rows)::BIGINT AS affected_rows,
       coalesce(string_agg(DISTINCT source_file, ', ' ORDER BY source_file)
                FILTER (source_file <> ''), '') AS source_files
FROM issue_log WHERE severity = 'critical' AND status IN ('fail', 'warn') GROUP BY ALL
