WITH touches AS (
    SELECT *, unnest(deal_ids) AS deal_id FROM live_engagements WHERE occurred_at IS NOT NULL
), stages AS (
    SELECT tenant_id, id, updated_at, coalesce(properties ->> 'dealstage', '') AS deal_stage
    FROM version_rows
    WHERE resource = 'deals'
)
SELECT t.tenant_id, engagement_id, deal_id, engagement_type, occurred_at, deal_stage, updated_at AS deal_updated_at
FROM touches t
ASOF LEFT JOIN stages s ON s.tenant_id = t.tenant_id AND s.id = t.deal_id AND t.occurred_at >= s.updated_at
