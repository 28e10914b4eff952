-- Orders that lack only a price, valued at their product's last known one.
WITH kept AS MATERIALIZED {{kept_rows}},
unpriced AS (
    SELECT * FROM {{typed_rows}} ANTI JOIN kept USING (order_id)
    WHERE defect = 'unit_price' AND price IS NULL AND discount BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY folders, row_number_in_file) = 1
),
valued AS (
    SELECT u.order_id, u.business_date, u.quantity, u.discount,
           last(k.price ORDER BY k.placed_at, k.order_id) AS stand_in
    FROM unpriced u LEFT JOIN kept k ON k.product_id = u.product_id AND k.placed_at <= u.placed_at
    GROUP BY ALL
)
SELECT business_date, count(*) AS unpriced_orders, count(stand_in) AS valued_orders,
       coalesce(round(sum((quantity * stand_in * (1 - discount))::DECIMAL(38, 6)), 2), 0)::DOUBLE
           AS estimated_net
FROM valued GROUP BY ALL
