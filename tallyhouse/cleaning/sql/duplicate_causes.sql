-- Per shop, its repeated rows by where the first copy lies.
WITH copies AS (
    SELECT shop, order_id, source_path, row_number() OVER in_order AS n,
           CASE WHEN source_path = first(source_path) OVER in_order THEN 'within_file'
                WHEN shop <> first(shop) OVER in_order THEN 'other_shop'
                WHEN business_date = first(business_date) OVER in_order THEN 'resent_date'
                ELSE 'other_date' END AS cause
    FROM {{typed_rows}} WHERE order_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY order_id ORDER BY folders, row_number_in_file)
)
SELECT shop, cause, count(*) AS duplicate_rows, count(DISTINCT source_path) AS files
FROM copies WHERE n > 1 GROUP BY ALL
