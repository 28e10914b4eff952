-- Raw rows against orders, revenue and open issues per date.
WITH delivered AS (
    SELECT business_date, count(*) AS raw_rows, bool_or(is_late_arrival) AS any_late
    FROM raw_orders GROUP BY ALL
),
booked AS (
    SELECT business_date, count(*) AS n, count(DISTINCT customer_id) AS customers,
           sum(gross) AS gross, sum(rebate) AS rebate, sum(net) AS net
    FROM {{kept_rows}} GROUP BY ALL
),
found AS (
    SELECT try_cast(business_date AS DATE) AS business_date, count(*) AS issues
    FROM {{all_issues}} WHERE status <> 'pass' GROUP BY 1
)
SELECT business_date, raw_rows, coalesce(n, 0) clean_orders, raw_rows - clean_orders rows_removed,
       coalesce(customers, 0) AS unique_customers,
       coalesce(round(gross, 2), 0)::DOUBLE AS gross_revenue,
       coalesce(round(rebate, 2), 0)::DOUBLE AS discount_amount,
       coalesce(round(net, 2), 0)::DOUBLE AS net_revenue,
       ((net * 1000000)::HUGEINT // n + 5000) // 10000 / 100 AS avg_order_value,
       any_late, coalesce(issues, 0) AS open_issues
FROM delivered LEFT JOIN booked USING (business_date) LEFT JOIN found USING (business_date)
