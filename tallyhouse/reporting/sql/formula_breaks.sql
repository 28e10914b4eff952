-- Stored orders whose amounts do not follow from their qty, price and discount.
WITH expected AS (
    SELECT *, qty * unit_price AS gross, gross * discount_pct AS rebate, gross - rebate AS net
    FROM stored_orders
)
SELECT order_id, business_date,
       concat_ws(', ', if(abs(round(gross_revenue - gross, 6)) > 0.005, 'gross_revenue', NULL),
                 if(abs(round(discount_amount - rebate, 6)) > 0.005, 'discount_amount', NULL),
                 if(abs(round(net_revenue - net, 6)) > 0.005, 'net_revenue', NULL)) AS off_columns,
       qty, gross_revenue / nullif(unit_price, 0) AS implied_qty, net_revenue, net AS expected_net
FROM expected WHERE off_columns <> ''
