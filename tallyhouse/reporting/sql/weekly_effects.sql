-- Each week's change in net revenue, split into volume, price, discount and assortment.
WITH totals AS (
    SELECT week_start, product_id, sum(qty) AS units, round(sum(gross), 2)::DOUBLE AS gross,
           round(sum(net), 2)::DOUBLE AS net
    FROM {{booked_orders}} GROUP BY ALL
),
effects AS (
    SELECT week_start, coalesce(b.net, 0) - coalesce(a.net, 0) AS difference,
           coalesce(a.units > 0 AND a.gross > 0 AND b.units > 0, false) AS continues,
           if(continues, a.net * (b.units / a.units - 1), 0) AS volume,
           if(continues, a.net * (b.gross / a.gross - b.units / a.units), 0) AS price,
           if(continues, 0, difference) AS assortment
    FROM (SELECT * REPLACE (week_start + 7 AS week_start) FROM totals) a
    FULL JOIN totals b USING (week_start, product_id)
),
rounded AS (
    SELECT week_start, round(sum(difference::DECIMAL(38, 6)), 2) AS difference,
           round(sum(volume::DECIMAL(38, 6)), 2) AS volume,
           round(sum(price::DECIMAL(38, 6)), 2) AS price,
           round(sum(assortment::DECIMAL(38, 6)), 2) AS assortment
    FROM effects GROUP BY week_start
)
SELECT week_start, difference::DOUBLE AS net_difference, volume::DOUBLE AS volume_effect,
       price::DOUBLE AS price_effect,
       (difference - volume - price - assortment)::DOUBLE AS discount_effect,
       assortment::DOUBLE AS assortment_effect
FROM rounded
WHERE week_start > (SELECT min(week_start) FROM totals)
  AND week_start <= (SELECT max(week_start) FROM totals)
