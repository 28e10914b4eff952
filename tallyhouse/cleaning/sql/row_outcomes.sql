-- Per date, what became of the raw rows and what they were worth at face value.
WITH judged AS (
    SELECT business_date,
           row_number() OVER (PARTITION BY order_id, defect ORDER BY folders, row_number_in_file) n,
           coalesce(defect, if(n = 1, 'booked', 'duplicate')) AS outcome,
           CASE WHEN quantity > 0 AND price >= 0 AND discount BETWEEN 0 AND 1 THEN net END AS worth
    FROM {{typed_rows}}
)
SELECT business_date, outcome, count(*) AS row_count, count(worth) AS priced_rows,
       round(coalesce(sum(worth), 0), 2)::DOUBLE AS face_value
FROM judged GROUP BY ALL
