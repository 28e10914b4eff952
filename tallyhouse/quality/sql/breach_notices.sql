-- What each shop has to be told about its files.
SELECT shop, gap_start AS business_date, 'missing_files' AS breach, NULL::VARCHAR AS file_path,
       'no file up to ' || gap_end AS detail
FROM {{delivery_gaps}}
UNION ALL
SELECT split_part(file_path, '/', 1), business_date, 'unreadable_file', file_path, 'send it again'
FROM raw_files WHERE header_columns IS NULL
UNION ALL
SELECT split_part(file_path, '/', 1), business_date, 'missing_columns', file_path, missing_columns
FROM {{header_drift}} JOIN raw_files USING (file_path) WHERE missing_columns <> ''
UNION ALL
SELECT shop, business_date, 'overdue', file_path, floor(hours_late)::BIGINT || ' hours late'
FROM {{overdue_deliveries}} WHERE escalate
