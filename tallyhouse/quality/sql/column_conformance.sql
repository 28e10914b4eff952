-- Breaches of the feed agreement per shop and column.
WITH judged AS (
    SELECT shop,
           if(order_id IS NULL, 'null', '') AS order_id,
           CASE WHEN order_timestamp IS NULL THEN 'null' WHEN placed_at IS NULL THEN 'type'
                ELSE '' END AS order_timestamp,
           if(customer_id IS NULL, 'null', '') AS customer_id,
           if(product_id IS NULL, 'null', '') AS product_id,
           '' AS product_name,
           '' AS category,
           CASE WHEN qty IS NULL THEN 'null'
                WHEN quantity IS NULL OR quantity <> floor(quantity) THEN 'type'
                WHEN quantity <= 0 THEN 'range' ELSE '' END AS qty,
           CASE WHEN unit_price IS NULL THEN 'null' WHEN price IS NULL THEN 'type'
                WHEN price < 0 THEN 'range' ELSE '' END AS unit_price,
           CASE WHEN discount_pct IS NULL THEN 'null' WHEN given_discount IS NULL THEN 'type'
                WHEN discount NOT BETWEEN 0 AND 1 THEN 'range' ELSE '' END AS discount_pct,
           CASE WHEN region IS NULL THEN 'null'
                WHEN lower(regexp_extract(
                    region, '^[\p{Z}\x09-\x0d\x85]*([A-Za-z]+)[\p{Z}\x09-\x0d\x85]*$', 1))
                    IN ('north', 'south', 'east', 'west') THEN '' ELSE 'range' END AS region
    FROM {{typed_rows}}
)
SELECT shop, name AS column_name, count(*) AS row_count,
       count(*) FILTER (value = 'null') AS null_breaches,
       count(*) FILTER (value = 'type') AS type_breaches,
       count(*) FILTER (value = 'range') AS range_breaches,
       count(*) FILTER (value = '') / count(*) AS conforming_share
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (shop))) GROUP BY ALL
