-- The ten best sellers under the filter.
SELECT product_name, category, count(*) AS orders_count, sum(qty)::BIGINT AS units_sold,
       round(sum(net), 2)::DOUBLE AS net_revenue
FROM {{chosen_orders}} GROUP BY ALL ORDER BY 5 DESC, 1 NULLS LAST, 2 LIMIT 10
