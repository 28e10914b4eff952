-- Each shop's stretches of dates without a file.
WITH missing AS (
    SELECT shop, business_date,
           business_date - (row_number() OVER (PARTITION BY shop ORDER BY business_date))::INT gap
    FROM {{shop_calendar}}
    ANTI JOIN (SELECT split_part(file_path, '/', 1) AS shop, business_date FROM raw_files)
        USING (shop, business_date)
)
SELECT shop, min(business_date) gap_start, max(business_date) gap_end, count(*)::INTEGER gap_days
FROM missing GROUP BY shop, gap
