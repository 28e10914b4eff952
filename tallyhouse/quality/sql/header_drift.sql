-- Each header against the agreed columns and the shop's previous header.
WITH headers AS (
    SELECT file_path, list_sort(list_distinct(header_columns)) AS names,
           lag(list_sort(list_distinct(header_columns))) OVER (
               PARTITION BY split_part(file_path, '/', 1)
               ORDER BY business_date, delivered_at, file_path) AS previous,
           ['order_id', 'order_timestamp', 'customer_id', 'product_id', 'qty', 'unit_price'] needed,
           list_sort(needed || ['product_name', 'category', 'discount_pct', 'region']) AS agreed
    FROM raw_files WHERE header_columns IS NOT NULL
)
SELECT file_path,
       coalesce(array_to_string([c FOR c IN agreed IF c NOT IN names], ', '), '') missing_columns,
       coalesce(array_to_string([c FOR c IN names IF c NOT IN agreed], ', '), '') extra_columns,
       CASE WHEN previous IS NOT NULL
            THEN coalesce(array_to_string([c FOR c IN names IF c NOT IN previous], ', '), '')
            END AS added_columns,
       CASE WHEN previous IS NOT NULL
            THEN coalesce(array_to_string([c FOR c IN previous IF c NOT IN names], ', '), '')
            END AS removed_columns,
       CASE WHEN NOT list_has_all(names, agreed) THEN 'critical'
            WHEN NOT list_has_all(agreed, names) THEN 'warning' ELSE 'info' END AS severity,
       NOT list_has_all(names, needed) AS loses_rows
FROM headers
