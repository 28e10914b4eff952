-- Every shop with every date of the reporting period.
SELECT shop, unnest((SELECT list(business_date) FROM {{expected_dates}})) AS business_date
FROM (SELECT DISTINCT split_part(file_path, '/', 1) AS shop FROM raw_files)
