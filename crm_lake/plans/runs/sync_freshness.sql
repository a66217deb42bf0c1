WITH requested AS (
    SELECT *, max(created_at) FILTER (status = 'completed') OVER (PARTITION BY tenant_id, resource) AS last_completed_at
    FROM run_resources
    WHERE created_at < TIMESTAMPTZ '2026-01-03 00:00:00+00'
)
SELECT tenant_id, resource, last_completed_at,
       (epoch_us(TIMESTAMP '2026-01-03') - epoch_us(last_completed_at)) // 1000000 AS age_seconds,
       count(*) FILTER (status = 'failed' AND coalesce(created_at > last_completed_at, true)) AS n_failed_since,
       first(status ORDER BY created_at DESC, scan_id) AS latest_status,
       watermark_at
FROM requested LEFT JOIN sync_watermarks USING (tenant_id, resource)
GROUP BY tenant_id, resource, last_completed_at, watermark_at
