WITH earned AS (
    SELECT tenant_id, resource, max(least(max_updated_at, cut_to_millis(created_at))) AS expected_at
    FROM run_progress
    WHERE status = 'completed' AND max_updated_at IS NOT NULL
    GROUP BY ALL
)
SELECT tenant_id, resource, watermark_at AS stored_at, expected_at,
       CASE WHEN stored_at IS NULL THEN 'missing'
            WHEN expected_at IS NULL THEN 'unexplained'
            WHEN stored_at < expected_at THEN 'behind'
            ELSE 'ahead' END AS problem
FROM sync_watermarks FULL JOIN earned USING (tenant_id, resource)
WHERE watermark_at IS DISTINCT FROM expected_at
