-- Revenue per region.
SELECT region, count(*) AS orders_count, round(sum(net), 2)::DOUBLE AS net_revenue
FROM {{booked_orders}} GROUP BY ALL
