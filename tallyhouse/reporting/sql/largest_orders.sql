-- Each date's five largest orders with their net revenue computed again.
SELECT business_date,
       (row_number() OVER (PARTITION BY business_date ORDER BY net_revenue DESC, order_id))::INTEGER
           AS position,
       order_id, product_name, qty, unit_price, discount_pct, gross_revenue, discount_amount,
       net_revenue,
       round((qty * unit_price * (1 - discount_pct))::DECIMAL(38, 6), 2)::DOUBLE AS computed_net,
       computed_net = round(net, 2)::DOUBLE AS formula_matches
FROM {{booked_orders}} QUALIFY position <= 5
