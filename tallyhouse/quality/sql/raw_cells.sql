-- One row per raw row and business column.
SELECT source_path, source_file, business_date, column_name, text
FROM raw_orders UNPIVOT INCLUDE NULLS (
    text FOR column_name IN (order_id, order_timestamp, customer_id, product_id, product_name,
                             category, qty, unit_price, discount_pct, region))
