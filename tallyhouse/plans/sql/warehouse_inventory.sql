-- Rows and net revenue of each table and view of a warehouse built from the raw orders.
WITH stored_orders AS MATERIALIZED {{fact_orders}},
contents(object_name, object_kind, row_count, net) AS (
    SELECT 'raw_sales_orders', 'table', count(*), NULL FROM raw_orders
    UNION ALL SELECT 'fact_sales_orders', 'table', count(*), sum(net) FROM {{booked_orders}}
    UNION ALL SELECT 'mart_daily_revenue', 'view', count(*), sum(net_revenue::DECIMAL(38, 6))
              FROM {{daily_revenue}}
    UNION ALL SELECT 'mart_top_products', 'view', count(*), sum(net_revenue::DECIMAL(38, 6))
              FROM {{product_revenue}}
    UNION ALL SELECT 'mart_region_revenue', 'view', count(*), sum(net_revenue::DECIMAL(38, 6))
              FROM {{region_revenue}}
    UNION ALL SELECT unnest(['dq_issues', 'mart_dq_summary']), unnest(['table', 'view']), count(*),
                     NULL FROM {{all_issues}}
)
SELECT object_name, object_kind, row_count, round(net, 2)::DOUBLE AS net_revenue FROM contents
