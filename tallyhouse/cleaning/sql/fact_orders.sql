-- The fact table of the raw orders.
WITH labels AS MATERIALIZED {{clean_labels}}
SELECT order_id, placed_at AS order_timestamp, customer_id, product_id,
       n.clean_value AS product_name, c.clean_value AS category,
       try_cast(trunc(quantity) AS INTEGER) AS qty, price AS unit_price, discount AS discount_pct,
       r.clean_value AS region,
       quantity * price AS gross_revenue, gross_revenue * discount AS discount_amount,
       gross_revenue - discount_amount AS net_revenue,
       source_file, business_date, ingested_at, is_late_arrival
FROM {{kept_rows}} kept
LEFT JOIN labels n ON n.raw_value = kept.product_name
LEFT JOIN labels c ON c.raw_value = kept.category
LEFT JOIN labels r ON r.raw_value = kept.region
