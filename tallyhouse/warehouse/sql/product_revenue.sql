-- Revenue per product, name and category.
SELECT product_id, product_name, category, count(*) AS orders_count, sum(qty)::BIGINT units_sold,
       round(sum(net), 2)::DOUBLE AS net_revenue
FROM {{booked_orders}} GROUP BY ALL
