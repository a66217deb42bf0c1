SELECT tenant_id, scan_id, page_no, pos, id AS deal_id, company_ids, len(embedded_ids) AS n_embedded,
       coalesce(n_continuations, 0) AS n_pages, list_outcome AS outcome
FROM linked_records
WHERE resource = 'deals' AND is_good
