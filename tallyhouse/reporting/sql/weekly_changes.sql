-- Week-on-week revenue, overall and per region.
WITH totals AS (
    SELECT week_start, grouping(region) = 1 AS all_regions, region, count(*) AS n,
           round(sum(gross), 2) AS gross, round(sum(net), 2) AS net
    FROM {{booked_orders}} GROUP BY GROUPING SETS ((week_start), (week_start, region))
),
grid AS (
    SELECT unnest((SELECT list(week_start) FROM {{all_weeks}})) AS week_start, all_regions, region
    FROM (SELECT DISTINCT all_regions, region FROM totals)
),
filled AS (
    SELECT g.*, coalesce(n, 0) AS n, coalesce(t.gross, 0) AS gross, coalesce(t.net, 0) AS net,
           nullif(lag(t.gross) OVER series, 0) AS gross_before,
           nullif(lag(t.net) OVER series, 0) AS net_before
    FROM grid g LEFT JOIN totals t ON g.week_start = t.week_start
     AND g.all_regions = t.all_regions AND g.region IS NOT DISTINCT FROM t.region
    WINDOW series AS (PARTITION BY g.all_regions, g.region ORDER BY g.week_start)
)
SELECT week_start, all_regions, region, n AS orders_count,
       gross::DOUBLE AS gross_revenue, net::DOUBLE AS net_revenue,
       (gross - gross_before)::DOUBLE / gross_before::DOUBLE AS gross_change,
       (net - net_before)::DOUBLE / net_before::DOUBLE AS net_change,
       coalesce(abs(net - net_before) * 100 >= abs(net_before) * 3, false) AS needs_review
FROM filled
