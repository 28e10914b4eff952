-- Every raw label with its stripped and title-cased form, worked out letter by letter.
WITH labels AS (
    SELECT DISTINCT unnest([product_name, category, region]) AS raw_value FROM raw_orders
),
letters AS (
    SELECT raw_value,
           regexp_extract_all(
               regexp_replace(raw_value, '^[\p{Z}\x09-\x0d\x85]+|[\p{Z}\x09-\x0d\x85]+$', '', 'g'),
               '(?s).') AS letter
    FROM labels WHERE raw_value IS NOT NULL
)
SELECT raw_value,
       coalesce(array_to_string(
           [CASE WHEN i > 1 AND regexp_matches(letter[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]')
                 THEN lower(letter[i]) ELSE upper(letter[i]) END
            FOR i IN range(1, len(letter) + 1)], ''), '') AS clean_value
FROM letters
