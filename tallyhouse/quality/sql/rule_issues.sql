-- The business rule check.
WITH tested AS (
    SELECT source_file, business_date,
           unnest(['null order_id', 'null product_id', 'qty <= 0', 'unit_price < 0',
                   'discount_pct outside [0,1]', 'unparseable order_timestamp']) AS wording,
           unnest(['order_id', 'product_id', 'qty', 'unit_price', 'discount_pct',
                   'order_timestamp']) AS affected_column,
           unnest([order_id IS NULL, product_id IS NULL, quantity <= 0, price < 0,
                   discount NOT BETWEEN 0 AND 1,
                   order_timestamp IS NOT NULL AND placed_at IS NULL]) AS broken
    FROM {{typed_rows}}
),
found AS (
    SELECT 'business_rule_check' AS check_name,
           CASE WHEN wording LIKE 'null %' THEN 'critical' ELSE 'warning' END AS severity,
           'fail' AS status, source_file, min(business_date)::VARCHAR AS business_date,
           affected_column, count(*) FILTER (broken) AS affected_rows,
           affected_rows || ' rows with ' || wording || ' in ' || source_file AS message
    FROM tested GROUP BY source_file, wording, affected_column HAVING affected_rows > 0
)
SELECT * FROM found
UNION ALL
SELECT 'business_rule_check', 'info', 'pass', '', '', '', 0, 'All business-rule checks passed.'
WHERE NOT EXISTS (FROM found)
