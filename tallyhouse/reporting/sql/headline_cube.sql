-- The headline figures for every subset of date, region and category.
SELECT grouping(business_date) = 1 AS all_dates, grouping(region) = 1 AS all_regions,
       grouping(category) = 1 AS all_categories, business_date, region, category,
       count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       round(sum(gross), 2)::DOUBLE AS total_gross, round(sum(rebate), 2)::DOUBLE AS total_discount,
       round(sum(net), 2)::DOUBLE AS total_net
FROM {{booked_orders}} GROUP BY CUBE (business_date, region, category) HAVING count(*) > 0
