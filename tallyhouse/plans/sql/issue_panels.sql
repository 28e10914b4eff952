-- The open issues of the raw orders and files, each with the panel of its check.
WITH panels(panel_position, check_name, panel_title) AS (
    VALUES (1, 'schema_check', 'Schema Drift'), (2, 'duplicate_check', 'Duplicate Orders'),
           (3, 'date_mismatch_check', 'Date Mismatch (wrong-date file)'),
           (4, 'null_spike_check', 'Null Spike'), (5, 'freshness_check', 'Missing / Late Files'),
           (6, 'business_rule_check', 'Business Rule Violation')
)
SELECT panel_position, panel_title,
       CASE WHEN bool_or(severity = 'critical') OVER panel THEN 'critical'
            WHEN bool_or(severity = 'warning') OVER panel THEN 'warning'
            ELSE 'info' END AS panel_severity,
       count(*) OVER panel AS panel_issues,
       check_name, severity, source_file, business_date, affected_column, affected_rows, message
FROM {{all_issues}} JOIN panels USING (check_name)
WHERE status IN ('fail', 'warn') WINDOW panel AS (PARTITION BY check_name)
