-- Orders by the date they were booked on and the date they were placed on.
WITH sides AS (
    SELECT unnest([business_date, placed_at::DATE]) AS calendar_date, unnest([true, false]) booked,
           business_date <> placed_at::DATE AS moved, net
    FROM {{kept_rows}}
)
SELECT calendar_date,
       count(*) FILTER (booked) booked_orders, round(sum(if(booked, net, 0)), 2)::DOUBLE booked_net,
       count(*) FILTER (NOT booked) AS placed_orders,
       round(sum(if(booked, 0, net)), 2)::DOUBLE AS placed_net,
       count(*) FILTER (moved AND booked) moved_out, count(*) FILTER (moved AND NOT booked) moved_in
FROM sides GROUP BY ALL
