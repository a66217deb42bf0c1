SELECT tenant_id, scan_id, page_no, pos, id, archived, source_time,
       coalesce(source_time, extracted_at) AS updated_at,
       record ->> 'email' AS email, record ->> 'firstName' AS first_name, record ->> 'lastName' AS last_name
FROM good_records
WHERE resource = 'owners'
