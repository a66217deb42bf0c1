SELECT tenant_id, scan_id, page_no, pos, id, archived, source_time,
       properties ->> 'dealname' AS deal_name, properties ->> 'amount' AS amount_text,
       as_number(properties ->> 'amount') AS amount, properties ->> 'dealstage' AS deal_stage,
       properties ->> 'pipeline' AS pipeline_id, company_ids
FROM linked_records
WHERE resource = 'deals' AND is_good
