-- Daily revenue under the filter.
SELECT business_date, count(*) AS orders_count, round(sum(gross), 2)::DOUBLE AS gross_revenue,
       round(sum(rebate), 2)::DOUBLE AS discount_amount, round(sum(net), 2)::DOUBLE AS net_revenue
FROM {{chosen_orders}} GROUP BY ALL
