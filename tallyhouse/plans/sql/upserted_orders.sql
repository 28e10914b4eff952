-- The stored orders after late copies have displaced on-time ones.
WITH changes AS MATERIALIZED (
    SELECT incoming.*, if(stored.order_id IS NULL, 'inserted', 'replaced') AS merge_action
    FROM {{fact_orders}} incoming LEFT JOIN stored_orders stored USING (order_id)
    WHERE stored.order_id IS NULL OR (incoming.is_late_arrival AND NOT stored.is_late_arrival)
)
SELECT order_id, business_date, qty, unit_price, discount_pct, net_revenue, is_late_arrival,
       merge_action
FROM (FROM changes
      UNION ALL SELECT *, 'unchanged' FROM stored_orders ANTI JOIN changes USING (order_id))
