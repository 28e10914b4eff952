-- Every spelling of a label, and how many spellings share its clean form.
WITH spellings AS (
    SELECT unnest(['region', 'category', 'product_name']) AS column_name,
           unnest([region, category, product_name]) AS raw_value
    FROM raw_orders
)
SELECT column_name, raw_value, clean_value, count(*) AS row_count,
       count(*) OVER (PARTITION BY column_name, clean_value) AS spellings
FROM spellings LEFT JOIN {{clean_labels}} USING (raw_value)
GROUP BY column_name, raw_value, clean_value
