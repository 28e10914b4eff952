-- Daily revenue without and with the late files.
WITH on_time AS (FROM raw_orders WHERE NOT is_late_arrival),
loads AS (
    (WITH raw_orders AS (FROM on_time) SELECT *, false AS rerun FROM {{kept_rows}})
    UNION ALL SELECT *, true FROM {{kept_rows}}
)
SELECT business_date,
       count(*) FILTER (NOT rerun) AS orders_before, count(*) FILTER (rerun) AS orders_after,
       round(sum(if(rerun, 0, gross)), 2)::DOUBLE AS gross_before,
       round(sum(if(rerun, gross, 0)), 2)::DOUBLE AS gross_after,
       round(sum(if(rerun, 0, net)), 2)::DOUBLE AS net_before,
       round(sum(if(rerun, net, 0)), 2)::DOUBLE AS net_after,
       round(net_after - net_before, 2) AS net_difference,
       CASE WHEN gross_before <> gross_after THEN 'volume'
            WHEN net_before <> net_after THEN 'discount' ELSE 'unchanged' END AS movement
FROM loads GROUP BY business_date
