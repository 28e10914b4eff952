-- Revenue per region under the filter.
SELECT region, count(*) AS orders_count, round(sum(net), 2)::DOUBLE AS net_revenue
FROM {{chosen_orders}} GROUP BY ALL
