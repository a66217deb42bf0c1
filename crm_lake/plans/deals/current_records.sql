SELECT tenant_id, resource, id, properties, payload, company_ids, archived, scan_id, updated_at
FROM current_rows
