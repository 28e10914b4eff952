-- The date mismatch check.
WITH dated AS (
    SELECT source_file, placed_at::DATE AS placed,
           min(business_date) OVER (PARTITION BY source_file) AS file_date
    FROM {{typed_rows}}
),
found AS (
    SELECT 'date_mismatch_check' AS check_name, 'warning' AS severity, 'fail' AS status,
           source_file, file_date::VARCHAR AS business_date, 'order_timestamp' AS affected_column,
           count(*) AS affected_rows,
           'File ''' || source_file || ''' (filename date ' || file_date
               || ') contains orders dated ['''
               || array_to_string(list_sort(list(DISTINCT placed)), ''', ''')
               || ''']. Possible late-delivery or mis-dated file.' AS message
    FROM dated WHERE placed <> file_date GROUP BY source_file, file_date
)
SELECT * FROM found
UNION ALL
SELECT 'date_mismatch_check', 'info', 'pass', '', '', '', 0,
       'All files contain orders matching their filename date.'
WHERE NOT EXISTS (FROM found)
