-- The current open issues per business date.
SELECT try_cast(business_date AS DATE) AS business_date, check_name, severity,
       count(*) AS issue_count, count(DISTINCT dataset_path) AS datasets,
       sum(affected_rows)::BIGINT AS affected_rows,
       coalesce(string_agg(DISTINCT affected_column, '; ' ORDER BY affected_column)
                FILTER (affected_column <> ''), '') AS affected_columns
FROM {{current_issues}}
WHERE status IN ('fail', 'warn') AND regexp_full_match(business_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_cast(business_date AS DATE) >= DATE '0001-01-01'
GROUP BY 1, 2, 3
