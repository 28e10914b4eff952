-- Duplicate rows from run to run.
SELECT *,
       lag(duplicate_rows) OVER (PARTITION BY dataset_path ORDER BY run_timestamp, run_id)
           AS previous_rows,
       duplicate_rows - previous_rows AS row_change,
       coalesce(['down', 'flat', 'up'][sign(row_change) + 2], 'first') AS direction
FROM (
    SELECT dataset_path, run_timestamp, run_id,
           sum(if(check_name = 'duplicate_check' AND status = 'fail', affected_rows, 0))::BIGINT
               AS duplicate_rows
    FROM issue_log GROUP BY ALL
)
