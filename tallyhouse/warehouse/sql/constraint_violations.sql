-- The stored orders that break each constraint of the fact table.
WITH kept AS (
    SELECT order_id,
           row_number() OVER (PARTITION BY order_id) = 1 AS unique_order_id,
           order_id || order_timestamp || customer_id || product_id IS NOT NULL AS identified,
           coalesce(qty, 0) >= 0 AS qty_not_negative,
           unit_price >= 0 AS price_not_negative,
           discount_pct BETWEEN 0 AND 1 AS discount_in_range,
           round(abs(discount_amount - gross_revenue * discount_pct), 6) <= 0.005
               AS discount_follows_gross,
           round(abs(net_revenue - (gross_revenue - discount_amount)), 6) <= 0.005
               AS net_follows_gross,
           source_file = strftime(business_date, 'sales_%Y-%m-%d.csv') AS dated_as_its_file
    FROM stored_orders
    -- A row that keeps all constraints, so that each is listed even for an empty table.
    UNION ALL SELECT NULL, true, true, true, true, true, true, true, true
)
SELECT constraint_name, count(*) FILTER (holds IS NOT TRUE) AS violating_rows,
       min(order_id) FILTER (holds IS NOT TRUE) AS example_order_id
FROM kept UNPIVOT INCLUDE NULLS (holds FOR constraint_name IN (COLUMNS(* EXCLUDE order_id)))
GROUP BY constraint_name
