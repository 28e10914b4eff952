-- The state of every shop's delivery for every date of the reporting period.
SELECT shop, business_date, count(file_path) AS files, min(delivered_at) AS first_delivered_at,
       CASE WHEN first_delivered_at <= business_date + 1 + TIME '02:00' THEN 'on_time'
            WHEN files > 0 THEN 'late'
            WHEN (SELECT max(delivered_at) FROM raw_files) > business_date + 1 + TIME '02:00'
                THEN 'missing'
            ELSE 'pending' END AS delivery_state
FROM {{shop_calendar}}
LEFT JOIN (SELECT *, split_part(file_path, '/', 1) shop FROM raw_files) USING (shop, business_date)
GROUP BY shop, business_date
