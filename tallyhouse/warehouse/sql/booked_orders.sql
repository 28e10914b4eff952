-- The stored orders with their amounts at six decimals, and their week.
SELECT *, gross_revenue::DECIMAL(38, 6) AS gross, discount_amount::DECIMAL(38, 6) AS rebate,
       net_revenue::DECIMAL(38, 6) AS net, date_trunc('week', business_date)::DATE AS week_start
FROM stored_orders
