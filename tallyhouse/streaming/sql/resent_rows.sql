-- Raw rows whose order is already stored.
SELECT source_path, row_number_in_file, order_id, r.business_date, s.business_date AS stored_date,
       s.net_revenue AS stored_net, quantity * price * (1 - discount) AS incoming_net,
       CASE WHEN incoming_net IS NULL THEN 'unpriced'
            WHEN abs(round(incoming_net - stored_net, 6)) > 0.005 THEN 'amended'
            ELSE 'resent' END AS verdict
FROM {{typed_rows}} r JOIN stored_orders s USING (order_id)
