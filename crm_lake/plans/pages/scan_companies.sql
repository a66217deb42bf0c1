SELECT tenant_id, scan_id, page_no, pos, id, archived, source_time,
       properties ->> 'name' AS name, properties ->> 'domain' AS domain, properties ->> 'industry' AS industry,
       properties ->> 'hs_lastmodifieddate' AS hs_lastmodifieddate
FROM good_records
WHERE resource = 'companies'
