-- The duplicate check.
WITH marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id ORDER BY string_split(source_path, '/'), row_number_in_file) AS copy
    FROM raw_orders
),
rate AS (
    SELECT (count(*) FILTER (copy > 1) * 20000 + count(*)) // nullif(2 * count(*), 0) AS r
    FROM marked
),
found AS (
    SELECT 'duplicate_check' AS check_name, 'warning' AS severity, 'fail' AS status, source_file,
           min(business_date)::VARCHAR AS business_date, 'order_id' AS affected_column,
           count(*) FILTER (copy > 1) AS affected_rows,
           affected_rows || ' duplicate order_id rows in ' || source_file || ' (overall dup rate: '
               || (SELECT printf('%d.%02d', r // 100, r % 100) FROM rate) || '%)' AS message
    FROM marked GROUP BY source_file HAVING affected_rows > 0
)
SELECT * FROM found
UNION ALL
SELECT 'duplicate_check', 'info', 'pass', '', '', '', 0, 'No duplicate order_id values found.'
WHERE NOT EXISTS (FROM found)
