-- Every stored date before and after the re-delivered ones are replaced.
WITH redelivered AS (FROM raw_orders SEMI JOIN stored_orders USING (business_date)),
untouched AS (FROM stored_orders ANTI JOIN redelivered USING (business_date)),
cleaned AS (WITH raw_orders AS (FROM redelivered) FROM {{fact_orders}}),
versions AS (
    SELECT *, true AS is_old FROM stored_orders
    UNION ALL SELECT *, false FROM untouched
    UNION ALL SELECT *, false FROM cleaned ANTI JOIN untouched USING (order_id)
)
SELECT business_date, business_date IN (SELECT business_date FROM raw_orders) AS replaced,
       count(*) FILTER (is_old) AS orders_before, count(*) FILTER (NOT is_old) AS orders_after,
       round(sum(if(is_old, net_revenue, 0)::DECIMAL(38, 6)), 2)::DOUBLE AS net_before,
       round(sum(if(is_old, 0, net_revenue)::DECIMAL(38, 6)), 2)::DOUBLE AS net_after
FROM versions GROUP BY business_date
