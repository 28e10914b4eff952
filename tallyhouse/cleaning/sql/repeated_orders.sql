-- Order ids on more than one raw row.
SELECT order_id, count(*) AS copies, count(DISTINCT source_path) AS files,
       count(DISTINCT business_date) AS business_dates,
       count(DISTINCT [order_timestamp, customer_id, product_id, product_name, category, qty,
                       unit_price, discount_pct, region]) AS versions,
       count(DISTINCT [quantity, price, discount]) > 1 AS amounts_differ,
       first(source_path ORDER BY folders) AS first_path,
       last(source_path ORDER BY folders) AS last_path
FROM {{typed_rows}}
WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1
