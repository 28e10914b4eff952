-- Files with a null spike by their own shop's median share, the fraction above / below.
WITH shares AS (
    SELECT split_part(source_path, '/', 1) AS shop, source_path, column_name,
           count(*) AS row_count, count(*) - count(text) AS null_rows
    FROM {{raw_cells}} WHERE column_name NOT IN ('product_name', 'category')
    GROUP BY ALL
),
medians AS (
    SELECT shop, column_name, s[(len(s) + 1) // 2] AS a, s[len(s) // 2 + 1] AS b,
           (a[1] * b[2] + b[1] * a[2])::HUGEINT AS above, (2 * a[2] * b[2])::HUGEINT AS below
    FROM (SELECT shop, column_name, list([null_rows, row_count] ORDER BY null_rows / row_count) AS s
          FROM shares GROUP BY ALL)
)
SELECT source_path, column_name, row_count, null_rows, null_rows / row_count AS null_share,
       above / below AS shop_median
FROM shares JOIN medians USING (shop, column_name)
WHERE 5 * null_rows > row_count OR (above > 0 AND null_rows * below > 3 * above * row_count)
