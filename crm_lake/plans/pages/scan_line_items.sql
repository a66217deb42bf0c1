SELECT tenant_id, scan_id, page_no, pos, id, archived, source_time,
       properties ->> 'name' AS name, properties ->> 'hs_product_id' AS hs_product_id,
       as_number(properties ->> 'quantity') AS quantity, as_number(properties ->> 'price') AS price,
       as_number(properties ->> 'amount') AS amount
FROM good_records
WHERE resource = 'line_items'
