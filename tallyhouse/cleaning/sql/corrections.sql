-- What was corrected between raw rows and orders.
WITH raw AS (
    SELECT count(*) AS raw_rows, count(*) FILTER (copy > 1) AS dup_rows_removed,
           count(*) - count(DISTINCT order_id) AS dup_count
    FROM (SELECT order_id, row_number() OVER (PARTITION BY order_id) AS copy FROM raw_orders)
),
kept AS (
    SELECT *, order_id IN (SELECT order_id FROM raw_orders GROUP BY 1 HAVING count(*) > 1) repeated
    FROM {{kept_rows}}
),
booked AS (
    SELECT count(*) AS clean_rows,
           coalesce(round(sum(net), 2), 0)::DOUBLE AS total_net,
           coalesce(round(sum(gross), 2), 0)::DOUBLE AS total_gross,
           coalesce(round(sum(rebate), 2), 0)::DOUBLE AS total_discount,
           count(*) FILTER (repeated) AS dup_order_count,
           coalesce(round(sum(net) FILTER (repeated), 2), 0)::DOUBLE AS dup_revenue_saved
    FROM kept
)
SELECT raw_rows, clean_rows, raw_rows - clean_rows AS removed_rows, dup_rows_removed,
       removed_rows - dup_rows_removed AS invalid_dropped, dup_count,
       total_net, total_gross, total_discount, dup_order_count, dup_revenue_saved
FROM raw POSITIONAL JOIN booked
