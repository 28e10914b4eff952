-- Numbers that are present but unreadable.
WITH cells AS (
    SELECT source_file, unnest(['qty', 'unit_price', 'discount_pct']) AS affected_column,
           unnest([qty, unit_price, discount_pct]) AS text,
           unnest([quantity, price, given_discount]) AS number
    FROM {{typed_rows}}
),
bad AS (
    SELECT source_file, affected_column, text, count(*) AS n
    FROM cells WHERE text IS NOT NULL AND number IS NULL GROUP BY ALL
)
SELECT source_file, affected_column, sum(n)::BIGINT AS affected_rows, count(*) AS distinct_values,
       first(text ORDER BY n DESC, text) AS commonest_value,
       if(affected_column = 'discount_pct', 'set_to_zero', 'row_dropped') AS effect
FROM bad GROUP BY source_file, affected_column
