-- Each valid row that no row arriving with or before it precedes in load order, with its time in force.
WITH valid AS (SELECT * FROM {{typed_rows}} WHERE defect IS NULL),
booked AS (
    SELECT *, quantity * price - quantity * price * discount AS net_revenue
    FROM valid AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM valid AS rival
        WHERE rival.order_id = own.order_id AND rival.ingested_at <= own.ingested_at
          AND (rival.folders, rival.row_number_in_file) < (own.folders, own.row_number_in_file))
)
SELECT order_id, (row_number() OVER by_time)::INT AS version, ingested_at AS valid_from,
       lead(ingested_at) OVER by_time AS valid_to, source_path, row_number_in_file, business_date,
       net_revenue,
       CASE WHEN row_number() OVER by_time = 1 THEN 'new'
            WHEN business_date <> lag(business_date) OVER by_time THEN 'moved'
            WHEN round(net_revenue - lag(net_revenue) OVER by_time, 6) <> 0 THEN 'repriced'
            ELSE 'resent' END AS change_kind
FROM booked WINDOW by_time AS (PARTITION BY order_id ORDER BY ingested_at)
