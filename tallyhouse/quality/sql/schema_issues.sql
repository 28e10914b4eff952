-- The schema check.
WITH counted AS (
    SELECT source_file, min(business_date)::VARCHAR AS business_date, count(*) AS affected_rows,
           count(COLUMNS(['order_id', 'order_timestamp', 'customer_id', 'product_id', 'region',
                          'product_name', 'category', 'qty', 'unit_price', 'discount_pct']))
    FROM raw_orders GROUP BY source_file
),
filled AS (UNPIVOT counted ON COLUMNS(* EXCLUDE (source_file, business_date, affected_rows))),
drift AS (
    SELECT source_file, business_date, affected_rows, 'critical' AS severity,
           'Missing required columns' AS wording, list(name ORDER BY name) AS names
    FROM filled WHERE value = 0 GROUP BY ALL
    UNION ALL
    SELECT source_file, business_date, affected_rows, 'warning', 'Unexpected extra columns',
           (SELECT list(DISTINCT name ORDER BY name)
            FROM (SELECT unnest(header_columns) AS name FROM raw_files)
            WHERE name NOT IN (SELECT name FROM filled))
    FROM counted
),
found AS (
    SELECT 'schema_check' AS check_name, severity, 'fail' AS status, source_file, business_date,
           array_to_string(names, ', ') AS affected_column, affected_rows,
           wording || ': [''' || array_to_string(names, ''', ''') || ''']' AS message
    FROM drift WHERE names IS NOT NULL
)
SELECT * FROM found
UNION ALL
SELECT 'schema_check', 'info', 'pass', '', '', '', 0, 'All files match expected schema.'
WHERE NOT EXISTS (FROM found)
