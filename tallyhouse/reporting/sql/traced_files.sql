-- What each file delivered and what was booked of it.
SELECT r.business_date, source_path,
       if(bool_or(r.is_late_arrival), 'late', 'on_time') AS arrival_status,
       count(*) AS raw_rows, count(k.order_id) AS clean_orders,
       coalesce(sum(trunc(quantity)), 0)::BIGINT AS units_sold,
       coalesce(round(sum(gross), 2), 0)::DOUBLE AS gross_revenue,
       coalesce(round(sum(rebate), 2), 0)::DOUBLE AS discount_applied,
       coalesce(round(sum(net), 2), 0)::DOUBLE AS net_revenue
FROM raw_orders r LEFT JOIN {{kept_rows}} k USING (source_path, row_number_in_file)
GROUP BY ALL
