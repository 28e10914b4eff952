-- The raw rows that are not kept, with the reason and the row that won.
SELECT r.source_path, r.row_number_in_file, r.order_id, coalesce(r.defect, 'duplicate') AS reason,
       k.source_path AS kept_path, k.row_number_in_file AS kept_row_number
FROM {{typed_rows}} r LEFT JOIN {{kept_rows}} k
  ON CASE WHEN r.defect IS NULL THEN r.order_id END = k.order_id
WHERE r.defect IS NOT NULL
   OR (r.source_path, r.row_number_in_file) <> (k.source_path, k.row_number_in_file)
