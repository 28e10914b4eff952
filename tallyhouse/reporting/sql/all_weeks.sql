-- Every week from the first of the stored orders to the last.
SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS))::DATE week_start
FROM {{booked_orders}}
