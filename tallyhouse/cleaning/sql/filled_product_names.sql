-- Names for kept orders that have none.
WITH orders AS MATERIALIZED {{kept_rows}},
item_names AS (
    WITH raw_orders AS (SELECT item_name product_name, '' category, '' region FROM orders)
    SELECT raw_value AS item_name, nullif(clean_value, '') AS own_name FROM {{clean_labels}}
),
usual AS (
    SELECT product_id, clean_value AS usual_name
    FROM orders JOIN {{clean_labels}} ON raw_value = product_name
    WHERE clean_value <> ''
    GROUP BY product_id, clean_value
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, clean_value) = 1
)
SELECT order_id, product_id, business_date, coalesce(own_name, usual_name) AS filled_name,
       CASE WHEN own_name IS NOT NULL THEN 'item_name'
            WHEN usual_name IS NOT NULL THEN 'other_orders' ELSE 'none' END AS name_source
FROM orders LEFT JOIN item_names USING (item_name) LEFT JOIN usual USING (product_id)
WHERE product_name IS NULL
