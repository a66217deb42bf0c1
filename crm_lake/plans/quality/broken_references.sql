WITH links AS (
    SELECT tenant_id, 'deals' AS resource, deal_id AS id, 'companies' AS target_resource,
           unnest(company_ids) AS target_id
    FROM live_deals
    UNION SELECT tenant_id, 'deals', deal_id, 'pipelines', pipeline_id FROM live_deals
    UNION SELECT tenant_id, 'engagements', engagement_id, 'owners', owner_id FROM live_engagements
    UNION SELECT tenant_id, 'engagements', engagement_id, 'deals', unnest(deal_ids) FROM live_engagements
)
SELECT l.*, CASE WHEN t.archived THEN 'archived' ELSE 'unknown' END AS problem
FROM links l
LEFT JOIN current_rows t ON t.tenant_id = l.tenant_id AND t.resource = l.target_resource AND t.id = l.target_id
WHERE target_id <> '' AND t.archived IS DISTINCT FROM false
