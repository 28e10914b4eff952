-- The ten products whose net revenue changed most in each week.
WITH totals AS (
    SELECT week_start, product_id, round(sum(net), 2) AS net FROM {{booked_orders}} GROUP BY ALL
),
moves AS (
    SELECT week_start, product_id, coalesce(a.net, 0) AS before, coalesce(b.net, 0) AS now
    FROM (SELECT * REPLACE (week_start + 7 AS week_start) FROM totals) a
    FULL JOIN totals b USING (week_start, product_id)
)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start
                           ORDER BY abs(now - before) DESC, product_id))::INT AS position,
       product_id, before::DOUBLE AS previous_net, now::DOUBLE AS net_revenue,
       (now - before)::DOUBLE AS net_difference
FROM moves
WHERE now <> before AND week_start > (SELECT min(week_start) FROM totals)
  AND week_start <= (SELECT max(week_start) FROM totals)
QUALIFY position <= 10
