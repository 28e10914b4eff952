-- Shop days that are three percent or more away from a week before.
WITH shop_days AS (
    SELECT split_part(source_path, '/', 1) AS shop, r.business_date,
           coalesce(round(sum(net), 2), 0) AS net, count(*) - count(k.order_id) AS removed,
           bool_or(r.is_late_arrival) OR count(DISTINCT source_path) > 1 AS corrected
    FROM raw_orders r LEFT JOIN {{kept_rows}} k USING (source_path, row_number_in_file)
    GROUP BY 1, 2
)
SELECT b.shop, b.business_date, a.net::DOUBLE AS previous_net, b.net::DOUBLE AS net_revenue,
       (b.net - a.net)::DOUBLE / a.net::DOUBLE AS net_change, a.removed + b.removed AS removed_rows,
       CASE WHEN a.corrected OR b.corrected THEN 'data_correction'
            WHEN removed_rows = 0 THEN 'real_movement' ELSE 'needs_review' END AS classification
FROM shop_days a JOIN shop_days b ON a.shop = b.shop AND a.business_date + 7 = b.business_date
WHERE a.net > 0 AND abs(b.net - a.net) * 100 >= a.net * 3
