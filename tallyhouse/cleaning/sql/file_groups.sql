-- Groups of files that share order ids, directly or through other files.
WITH RECURSIVE spokes AS (
    SELECT DISTINCT source_path AS a, min(source_path) OVER (PARTITION BY order_id) AS b
    FROM raw_orders WHERE order_id IS NOT NULL
),
links AS MATERIALIZED (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached(source_path, start) AS (
    SELECT DISTINCT source_path, source_path FROM raw_orders
    UNION
    SELECT b, start FROM reached JOIN links ON a = source_path WHERE start < b
)
SELECT source_path, group_path, count(*) OVER whole_group AS group_files,
       (sum(file_rows) OVER whole_group)::BIGINT AS group_rows
FROM (SELECT source_path, min(start) AS group_path FROM reached GROUP BY ALL)
JOIN (SELECT source_path, count(*) AS file_rows FROM raw_orders GROUP BY ALL) USING (source_path)
WINDOW whole_group AS (PARTITION BY group_path)
