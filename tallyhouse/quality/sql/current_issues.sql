-- The logged issues of each dataset's latest run.
SELECT dataset_path, run_id, run_timestamp, check_name, severity, status, affected_rows, message,
       source_file, business_date, affected_column,
       CASE WHEN severity = 'critical' THEN 1 WHEN severity = 'warning' THEN 2 ELSE 3 END
           AS severity_rank
FROM issue_log
QUALIFY rank() OVER (PARTITION BY dataset_path ORDER BY run_timestamp DESC, run_id DESC) = 1
