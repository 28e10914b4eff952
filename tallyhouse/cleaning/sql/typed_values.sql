-- The typed timestamp and numbers of every raw row.
SELECT source_path, row_number_in_file, placed_at AS order_timestamp, quantity AS qty,
       price AS unit_price, discount AS discount_pct
FROM {{typed_rows}}
