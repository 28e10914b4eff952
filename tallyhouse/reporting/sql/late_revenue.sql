-- The dates that depend on late files.
SELECT business_date, count(*) FILTER (is_late_arrival) AS late_orders,
       round(sum(if(is_late_arrival, net, 0)), 2)::DOUBLE AS late_net,
       count(*) - late_orders AS on_time_orders,
       round(sum(if(is_late_arrival, 0, net)), 2)::DOUBLE AS on_time_net,
       late_net / nullif(late_net + on_time_net, 0) AS late_share,
       (max(ingested_at::DATE - business_date) FILTER (is_late_arrival))::INTEGER AS max_delay_days
FROM {{booked_orders}} GROUP BY business_date HAVING late_orders > 0
