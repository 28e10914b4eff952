-- Raw rows with typed values, the first column that breaks its rule, and their amounts.
WITH patterns AS (
    SELECT *,
           '[[:space:]]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*' AS number,
           regexp_extract(order_timestamp,
               '^[[:space:]]*([0-9]{4}-[0-9]{2}-[0-9]{2})'
               || '(?:[T ]((?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:[.][0-9]+)?)?)'
               || '(?:Z|[+-][0-9]{2}:[0-9]{2})?)?[[:space:]]*$', ['day', 'clock']) AS stamp
    FROM raw_orders
),
converted AS (
    SELECT *,
           CASE WHEN regexp_full_match(qty, number) THEN try_cast(qty AS DOUBLE) END AS q,
           CASE WHEN regexp_full_match(unit_price, number)
                THEN try_cast(unit_price AS DOUBLE) END AS p,
           CASE WHEN regexp_full_match(discount_pct, number)
                THEN try_cast(discount_pct AS DOUBLE) END AS d
    FROM patterns
),
typed AS (
    SELECT * EXCLUDE (number, stamp, q, p, d),
           CASE WHEN stamp.day >= '0001'
                THEN try_cast(stamp.day AS DATE)
                     + coalesce(nullif(left(stamp.clock, 15), ''), '00:00')::TIME END AS placed_at,
           CASE WHEN isfinite(q) THEN q END AS quantity,
           CASE WHEN isfinite(p) THEN p END AS price,
           CASE WHEN isfinite(d) THEN d END AS given_discount,
           coalesce(given_discount, 0) AS discount
    FROM converted
)
SELECT *,
       string_split(source_path, '/') AS folders,
       split_part(source_path, '/', 1) AS shop,
       CASE WHEN order_id IS NULL THEN 'order_id'
            WHEN placed_at IS NULL THEN 'order_timestamp'
            WHEN customer_id IS NULL THEN 'customer_id'
            WHEN product_id IS NULL THEN 'product_id'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'qty'
            WHEN price IS NULL OR price < 0 THEN 'unit_price'
            WHEN discount NOT BETWEEN 0 AND 1 THEN 'discount_pct' END AS defect,
       try_cast(quantity * price AS DECIMAL(38, 6)) AS gross,
       try_cast(quantity * price * discount AS DECIMAL(38, 6)) AS rebate,
       try_cast(quantity * price * (1 - discount) AS DECIMAL(38, 6)) AS net
FROM typed
