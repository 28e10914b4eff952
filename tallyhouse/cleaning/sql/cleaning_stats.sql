-- Rows read, invalid, duplicate and clean.
SELECT raw_rows, valid AS after_invalid_removal, raw_rows - valid AS invalid_rows_dropped,
       valid - clean_rows AS duplicate_rows_removed, clean_rows, total_net_revenue
FROM (SELECT count(*) AS raw_rows, count(*) FILTER (defect IS NULL) AS valid FROM {{typed_rows}})
POSITIONAL JOIN (
    SELECT count(*) AS clean_rows, coalesce(round(sum(net), 2), 0)::DOUBLE AS total_net_revenue
    FROM {{kept_rows}}
)
