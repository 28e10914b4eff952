-- The values that the dashboard's filters offer.
SELECT option_kind,
       (row_number() OVER (PARTITION BY option_kind ORDER BY option_value NULLS LAST))::INTEGER
           AS position,
       option_value
FROM (SELECT DISTINCT unnest(['business_date', 'region', 'category']) AS option_kind,
             unnest([business_date::VARCHAR, region, category]) AS option_value
      FROM stored_orders)
