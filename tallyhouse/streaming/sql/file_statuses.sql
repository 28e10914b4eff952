-- Each file's status by the business rules and its null shares.
WITH broken AS (
    SELECT source_path, count(*) AS row_count,
           count(*) FILTER (order_id IS NULL OR product_id IS NULL) AS critical_rows,
           count(*) FILTER (quantity <= 0 OR price < 0 OR discount NOT BETWEEN 0 AND 1
                            OR (order_timestamp IS NOT NULL AND placed_at IS NULL)) AS warning_rows
    FROM {{typed_rows}} GROUP BY ALL
),
spikes AS (
    SELECT source_path, column_name FROM {{raw_cells}}
    WHERE column_name NOT IN ('product_name', 'category', 'discount_pct')
    GROUP BY ALL HAVING 5 * (count(*) - count(text)) > count(*)
)
SELECT broken.*,
       coalesce(string_agg(column_name, ', ' ORDER BY column_name), '') AS spiking_columns,
       CASE WHEN critical_rows > 0 THEN 'critical'
            WHEN warning_rows + count(column_name) > 0 THEN 'warning' ELSE 'pass' END AS file_status
FROM broken LEFT JOIN spikes USING (source_path)
GROUP BY source_path, row_count, critical_rows, warning_rows
