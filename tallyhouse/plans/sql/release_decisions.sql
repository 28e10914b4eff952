-- Whether each date's revenue may be shared.
WITH dates AS (FROM {{expected_dates}} UNION SELECT business_date FROM raw_orders),
booked AS (
    SELECT business_date, round(sum(net), 2)::DOUBLE AS net_revenue FROM {{kept_rows}} GROUP BY ALL
)
SELECT dates.business_date, net_revenue, count(*) FILTER (severity = 'critical') AS critical_issues,
       count(*) FILTER (check_name = 'null_spike_check' AND status = 'fail') AS null_spikes,
       CASE WHEN critical_issues > 0 THEN 'hold' WHEN net_revenue IS NULL THEN 'no_data'
            WHEN null_spikes > 0 THEN 'unreliable' ELSE 'release' END AS decision
FROM dates LEFT JOIN booked USING (business_date)
LEFT JOIN {{all_issues}} issues ON issues.business_date = dates.business_date::VARCHAR
GROUP BY dates.business_date, net_revenue
