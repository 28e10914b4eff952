-- The open issues of the raw orders and files.
SELECT business_date, check_name, severity, message, affected_column, affected_rows
FROM {{all_issues}} WHERE status <> 'pass'
