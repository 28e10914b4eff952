-- Files of which more than half the ids come from one other file.
WITH ids AS (
    SELECT DISTINCT order_id, source_path,
           first(source_path) OVER (
               PARTITION BY order_id ORDER BY string_split(source_path, '/')) AS origin_path
    FROM raw_orders WHERE order_id IS NOT NULL
),
files AS (
    SELECT source_path, count(DISTINCT order_id) AS file_ids, min(business_date) AS file_date
    FROM raw_orders GROUP BY ALL
),
shared AS (SELECT source_path, origin_path, count(*) AS shared_ids FROM ids GROUP BY ALL)
SELECT s.source_path, origin_path, f.file_ids, shared_ids, shared_ids / f.file_ids AS shared_share,
       s.source_path NOT IN (SELECT origin_path FROM ids) AS all_duplicates,
       f.file_date <> o.file_date AS wrong_date
FROM shared s
JOIN files f ON f.source_path = s.source_path
JOIN files o ON o.source_path = s.origin_path
WHERE s.source_path <> origin_path AND 2 * shared_ids > f.file_ids
