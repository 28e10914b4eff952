-- The stretches of consecutive runs in which each finding was present.
WITH numbered AS (
    SELECT *, row_number() OVER in_order AS run, lead(run_timestamp) OVER in_order AS next_run_at
    FROM (SELECT DISTINCT dataset_path, run_timestamp, run_id FROM issue_log)
    WINDOW in_order AS (PARTITION BY dataset_path ORDER BY run_timestamp, run_id)
),
sightings AS (
    SELECT *, struct_pack(dataset_path, check_name, severity, source_file, business_date,
                          affected_column) AS finding,
           run - dense_rank() OVER (PARTITION BY finding ORDER BY run) AS spell
    FROM issue_log JOIN numbered USING (dataset_path, run_timestamp, run_id)
    WHERE status = 'fail'
)
SELECT finding.*, * EXCLUDE (finding) FROM (
    SELECT finding, (row_number() OVER (PARTITION BY finding ORDER BY spell))::INTEGER spell_number,
           min(run_timestamp) AS first_seen, max(run_timestamp) AS last_seen,
           count(DISTINCT run) AS runs, max(affected_rows) AS peak_rows,
           last(next_run_at ORDER BY run) AS resolved_at
    FROM sightings GROUP BY finding, spell
)
