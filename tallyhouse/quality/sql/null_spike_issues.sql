-- The null spike check. The median share is the fraction above / below.
WITH shares AS (
    SELECT source_file, column_name, min(business_date) AS file_date,
           count(*) - count(text) AS nulls, count(*) AS n
    FROM {{raw_cells}} WHERE column_name NOT IN ('product_name', 'category', 'discount_pct')
    GROUP BY ALL
),
medians AS (
    SELECT column_name, s[(len(s) + 1) // 2] AS a, s[len(s) // 2 + 1] AS b,
           (a[1] * b[2] + b[1] * a[2])::HUGEINT AS above, (2 * a[2] * b[2])::HUGEINT AS below
    FROM (SELECT column_name, list([nulls, n] ORDER BY nulls / n) AS s FROM shares GROUP BY ALL)
),
spikes AS (
    SELECT *, (2000 * nulls + n) // (2 * n) AS own, ((2000 * above + below) // (2 * below))::INT mid
    FROM shares JOIN medians USING (column_name)
    WHERE 5 * nulls > n OR (above > 0 AND nulls * below > 3 * above * n)
),
found AS (
    SELECT 'null_spike_check' AS check_name, 'warning' AS severity, 'fail' AS status, source_file,
           file_date::VARCHAR AS business_date, column_name AS affected_column,
           nulls AS affected_rows,
           printf('Null spike in ''%s'' for %s: %d.%d%% null (global median: %d.%d%%)',
                  column_name, source_file, own // 10, own % 10, mid // 10, mid % 10) AS message
    FROM spikes
)
SELECT * FROM found
UNION ALL
SELECT 'null_spike_check', 'info', 'pass', '', '', '', 0, 'No null spikes detected.'
WHERE NOT EXISTS (FROM found)
