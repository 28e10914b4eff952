-- The summary of loading the raw orders and files.
SELECT files_discovered, late_files,
       (SELECT count(*) FROM {{expected_dates}} ANTI JOIN raw_files USING (business_date))
           AS missing_dates,
       failed_files, raw_rows, invalid_rows_dropped, duplicate_rows_removed, clean_rows,
       critical_issues, warning_issues, overall_status, total_net_revenue
FROM (SELECT count(*) AS files_discovered, count(*) FILTER (is_late_arrival) AS late_files,
             count(*) - count(header_columns) AS failed_files
      FROM raw_files)
POSITIONAL JOIN {{cleaning_stats}} POSITIONAL JOIN {{report_figures}}
