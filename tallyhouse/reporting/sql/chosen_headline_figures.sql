-- The headline figures under the filter.
SELECT round(sum(net), 2)::DOUBLE AS total_net, round(sum(gross), 2)::DOUBLE AS total_gross,
       round(sum(rebate), 2)::DOUBLE AS total_discount, count(*) AS total_orders,
       ((sum(net) * 1000000)::HUGEINT // count(*) + 5000) // 10000 / 100 AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM {{chosen_orders}}
