SELECT tenant_id, scan_id, page_no, pos, id, archived, source_time,
       properties ->> 'subject' AS subject, properties ->> 'content' AS content,
       properties ->> 'hs_pipeline' AS hs_pipeline, properties ->> 'hs_pipeline_stage' AS hs_pipeline_stage,
       properties ->> 'hs_ticket_priority' AS hs_ticket_priority,
       properties ->> 'hs_lastmodifieddate' AS hs_lastmodifieddate
FROM good_records
WHERE resource = 'tickets'
