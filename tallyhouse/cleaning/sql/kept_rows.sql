-- Each order id's first valid row in load order.
SELECT * FROM {{typed_rows}}
WHERE defect IS NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY folders, row_number_in_file) = 1
