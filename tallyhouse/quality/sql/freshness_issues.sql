-- The freshness check.
WITH found AS (
    SELECT 'freshness_check' AS check_name, 'warning' AS severity, 'fail' AS status,
           '' AS source_file, business_date::VARCHAR AS business_date, '' AS affected_column,
           0::BIGINT AS affected_rows,
           'No sales file found for expected date ' || business_date || '.' AS message
    FROM {{expected_dates}} ANTI JOIN raw_files USING (business_date)
)
SELECT * FROM found
UNION ALL
SELECT 'freshness_check', 'info', 'pass', '', '', '', 0,
       'All expected March 2025 dates have a sales file.'
WHERE NOT EXISTS (FROM found)
UNION ALL
SELECT 'freshness_check', 'info', 'warn', file_name, business_date::VARCHAR, '', 0,
       'Late-arrival file detected: ' || file_name
FROM raw_files WHERE is_late_arrival
