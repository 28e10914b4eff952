-- First deliveries that came after they were due.
WITH deliveries AS (
    SELECT split_part(file_path, '/', 1) AS shop, business_date, file_path,
           business_date + 1 + TIME '02:00' AS due_at, delivered_at, is_late_arrival
    FROM raw_files
    QUALIFY row_number() OVER (
        PARTITION BY shop, business_date ORDER BY delivered_at, file_path) = 1
)
SELECT *, (epoch_us(delivered_at) - epoch_us(due_at)) / 3600e6 AS hours_late,
       delivered_at > due_at + INTERVAL 48 HOURS AS escalate
FROM deliveries WHERE delivered_at > due_at
