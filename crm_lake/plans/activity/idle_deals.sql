WITH touches AS (
    SELECT tenant_id, occurred_at, unnest(deal_ids) AS deal_id
    FROM live_engagements
    WHERE occurred_at < TIMESTAMPTZ '2026-01-03 00:00:00+00'
)
SELECT tenant_id, deal_id, coalesce(stage, '') AS deal_stage, money::DECIMAL(38, 2) AS amount,
       count(occurred_at) AS n_touches, max(occurred_at) AS last_touch_at
FROM live_deals LEFT JOIN touches USING (tenant_id, deal_id)
WHERE is_open
GROUP BY ALL
HAVING last_touch_at IS NULL OR last_touch_at < TIMESTAMPTZ '2025-12-04 00:00:00+00'
