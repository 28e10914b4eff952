-- Every month with files, loaded on its own.
WITH months AS (
    SELECT date_trunc('month', business_date)::DATE AS month_start, count(*) AS files,
           count(*) FILTER (is_late_arrival) AS late_files,
           count(*) - count(header_columns) AS failed_files,
           day(last_day(min(business_date))) - count(DISTINCT business_date) AS missing_dates
    FROM raw_files GROUP BY 1
),
judged AS (
    SELECT date_trunc('month', business_date)::DATE AS month_start, net,
           CASE WHEN defect IS NOT NULL THEN 'invalid'
                WHEN row_number() OVER (PARTITION BY month_start, order_id, defect
                                        ORDER BY folders, row_number_in_file) > 1 THEN 'duplicate'
                ELSE 'clean' END AS fate
    FROM {{typed_rows}}
)
SELECT months.*, count(fate) AS raw_rows,
       count(*) FILTER (fate = 'invalid') AS invalid_rows_dropped,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows_removed,
       count(*) FILTER (fate = 'clean') AS clean_rows,
       round(sum(if(fate = 'clean', net, 0)), 2)::DOUBLE AS total_net_revenue
FROM months LEFT JOIN judged USING (month_start) GROUP BY ALL
