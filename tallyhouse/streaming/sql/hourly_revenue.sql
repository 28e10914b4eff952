-- Revenue per hour of ordering and region.
SELECT date_trunc('hour', order_timestamp) AS window_start, region, count(*) AS orders_count,
       count(*) FILTER (is_late_arrival) AS late_orders, round(sum(net), 2)::DOUBLE AS net_revenue
FROM {{booked_orders}} GROUP BY ALL
