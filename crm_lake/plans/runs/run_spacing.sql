WITH chains AS (
    SELECT tenant_id, scan_id, resource, status, created_at,
           status NOT IN ('completed', 'cancelled', 'failed') AS is_unfinished,
           greatest(created_at, finished_at) AS last_active_at
    FROM run_progress
)
SELECT tenant_id, c.scan_id, resource, c.status, c.created_at, e.scan_id AS earlier_scan_id,
       CASE WHEN NOT e.is_unfinished AND e.last_active_at < c.created_at
            THEN (epoch_us(c.created_at) - epoch_us(e.last_active_at)) / 86400e6 END AS idle_days,
       idle_days IS NULL AS is_overlapping
FROM chains c JOIN chains e USING (tenant_id, resource)
WHERE (e.created_at, e.scan_id) < (c.created_at, c.scan_id)
QUALIFY row_number() OVER (PARTITION BY c.scan_id, resource
                           ORDER BY e.is_unfinished DESC, e.last_active_at DESC, e.scan_id DESC) = 1
