-- The dashboard of a warehouse built from the raw orders.
WITH stored_orders AS MATERIALIZED {{fact_orders}},
orders AS {{booked_orders}},
issues AS MATERIALIZED (
    SELECT count(*) FILTER (severity = 'critical') AS critical,
           count(*) FILTER (severity = 'warning') AS warning,
           count(*) FILTER (status = 'pass') AS passed
    FROM {{all_issues}}
),
audit AS (
    SELECT raw_rows, dup_rows_removed, invalid_dropped, clean_rows, dup_revenue_saved
    FROM {{corrections}}
),
kpi AS (
    SELECT coalesce(round(sum(net), 2), 0) AS total_net,
           coalesce(round(sum(gross), 2), 0) AS total_gross,
           coalesce(round(sum(rebate), 2), 0) AS total_discount,
           count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers
    FROM orders
)
SELECT 'audit' AS panel, name AS label, NULL::VARCHAR AS detail, value::DOUBLE AS value
FROM (UNPIVOT audit ON COLUMNS(*))
UNION ALL SELECT 'kpi', name, NULL, value FROM (UNPIVOT kpi ON COLUMNS(*))
UNION ALL SELECT 'quality', name, NULL, value FROM (UNPIVOT issues ON COLUMNS(*))
UNION ALL SELECT 'daily', business_date::VARCHAR, NULL, net_revenue FROM {{daily_revenue}}
UNION ALL SELECT 'region', region, NULL, net_revenue FROM {{region_revenue}}
UNION ALL (SELECT 'product', product_name, category, round(sum(net), 2) FROM orders GROUP BY ALL
           ORDER BY 4 DESC, 2 NULLS LAST, 3 NULLS LAST LIMIT 10)
UNION ALL SELECT 'badge', CASE WHEN critical > 0 THEN 'CRITICAL' WHEN warning > 0 THEN 'WARNING'
                               ELSE 'PASS' END, NULL, NULL FROM issues
