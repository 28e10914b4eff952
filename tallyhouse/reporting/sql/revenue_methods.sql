-- The agreed daily net beside three mistaken ones.
SELECT v.business_date, coalesce(round(sum(k.net), 2), 0)::DOUBLE AS agreed_net,
       round(sum(v.net), 2)::DOUBLE AS net_with_duplicates,
       coalesce(round(sum(k.net) FILTER (k.channel = 'web'), 2), 0)::DOUBLE AS net_one_channel,
       coalesce(round(sum((k.quantity * k.price * (1 - 10 * k.discount))::DECIMAL(38, 6)), 2), 0)
           ::DOUBLE AS net_tenfold_discount
FROM {{typed_rows}} v LEFT JOIN {{kept_rows}} k USING (source_path, row_number_in_file)
WHERE v.defect IS NULL GROUP BY ALL
