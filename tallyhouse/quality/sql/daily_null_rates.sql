-- Null shares per date and column, and for how many days they have risen.
WITH counts AS (
    SELECT business_date, column_name, count(*) AS row_count, count(*) - count(text) AS null_rows
    FROM {{raw_cells}} GROUP BY ALL
),
compared AS (
    SELECT *, null_rows / row_count AS null_share,
           sum(null_rows) OVER prior_week / sum(row_count) OVER prior_week AS prior_week_share,
           null_rows * lag(row_count) OVER by_date > row_count * lag(null_rows) OVER by_date AS rose
    FROM counts
    WINDOW by_date AS (PARTITION BY column_name ORDER BY business_date),
           prior_week AS (PARTITION BY column_name ORDER BY business_date
                          RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
streaks AS (
    SELECT *, count(*) FILTER (rose IS NOT TRUE) OVER (
        PARTITION BY column_name ORDER BY business_date) AS streak
    FROM compared
)
SELECT * EXCLUDE (rose, streak),
       (row_number() OVER (PARTITION BY column_name, streak ORDER BY business_date) - 1)::INTEGER
           AS rising_days
FROM streaks
