-- The stored orders and the unseen ones of the raw orders.
SELECT order_id, business_date, qty, unit_price, discount_pct, net_revenue, is_late_arrival,
       merge_action
FROM (SELECT *, 'unchanged' AS merge_action FROM stored_orders
      UNION ALL SELECT *, 'inserted' FROM {{fact_orders}} ANTI JOIN stored_orders USING (order_id))
