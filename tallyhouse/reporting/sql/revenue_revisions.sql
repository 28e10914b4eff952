-- A full reload at the end of every day of ingestion, and the dates whose figures it changed.
WITH days AS (SELECT DISTINCT ingested_at::DATE AS known_on FROM raw_orders),
ranked AS (
    SELECT known_on, business_date, net,
           row_number() OVER (PARTITION BY known_on, order_id ORDER BY folders, row_number_in_file)
               = 1 AS is_kept
    FROM {{typed_rows}} JOIN days ON ingested_at::DATE <= known_on
    WHERE defect IS NULL
),
reloads AS (
    SELECT business_date, known_on, count(*) FILTER (is_kept) AS orders_count,
           round(coalesce(sum(net) FILTER (is_kept), 0), 2) AS total
    FROM ranked GROUP BY ALL
),
changes AS (
    SELECT *, total - lag(total, 1, 0) OVER by_day AS difference FROM reloads
    WINDOW by_day AS (PARTITION BY business_date ORDER BY known_on)
    QUALIFY difference <> 0 OR orders_count <> lag(orders_count, 1, 0) OVER by_day
)
SELECT business_date,
       (row_number() OVER (PARTITION BY business_date ORDER BY known_on))::INT AS revision,
       known_on, orders_count, total::DOUBLE AS net_revenue, difference::DOUBLE AS net_difference
FROM changes
