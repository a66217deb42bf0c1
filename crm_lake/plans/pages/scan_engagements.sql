SELECT tenant_id, scan_id, page_no, pos, id, archived, source_time,
       record ->> '$.engagement.type' AS engagement_type, record ->> '$.engagement.ownerId' AS owner_id,
       as_time(json_extract(record, '$.engagement.timestamp')) AS occurred_at,
       list_filter(json_extract_string(record, '$.associations.dealIds[*]'),
                   lambda entry: entry IS NOT NULL) AS deal_ids,
       record ->> '$.metadata.body' AS body
FROM good_records
WHERE resource = 'engagements'
