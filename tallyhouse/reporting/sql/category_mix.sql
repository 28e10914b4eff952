-- Each category's share of its month.
SELECT *, net_revenue / nullif(sum(net_revenue) OVER (PARTITION BY month_start), 0) AS net_share
FROM (
    SELECT date_trunc('month', business_date)::DATE AS month_start, category,
           count(*) AS orders_count, sum(qty)::BIGINT AS units_sold,
           round(sum(net), 2)::DOUBLE AS net_revenue
    FROM {{booked_orders}} GROUP BY ALL
)
