-- The stored orders' revenue by date and delivery of a file.
SELECT business_date, source_file, ingested_at, is_late_arrival,
       count(*) AS clean_orders, sum(qty)::BIGINT AS units_sold,
       round(sum(gross), 2)::DOUBLE gross_revenue, round(sum(rebate), 2)::DOUBLE discount_applied,
       round(sum(net), 2)::DOUBLE AS net_revenue
FROM {{booked_orders}} GROUP BY ALL
