-- Revenue per business date.
SELECT business_date, count(*) AS orders_count, count(DISTINCT customer_id) AS unique_customers,
       round(sum(gross), 2)::DOUBLE AS gross_revenue, round(sum(rebate), 2)::DOUBLE discount_amount,
       round(sum(net), 2)::DOUBLE AS net_revenue,
       ((sum(net) * 1000000)::HUGEINT // count(*) + 5000) // 10000 / 100 AS avg_order_value
FROM {{booked_orders}} GROUP BY business_date
