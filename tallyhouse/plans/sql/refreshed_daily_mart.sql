-- The daily mart after merging the raw orders week by week.
WITH merged AS (
    SELECT business_date, customer_id, gross_revenue, discount_amount, net_revenue
    FROM stored_orders
    UNION ALL
    SELECT business_date, customer_id, gross, rebate, net
    FROM {{typed_rows}} ANTI JOIN stored_orders USING (order_id)
    WHERE defect IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY date_trunc('week', ingested_at), folders, row_number_in_file
    ) = 1
)
SELECT * FROM (WITH stored_orders AS (FROM merged) FROM {{daily_revenue}})
