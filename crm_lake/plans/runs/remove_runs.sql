WITH requests AS (
    SELECT scan_id, tenant_id, count(*) AS n_requests, min(requested_at) AS first_requested_at
    FROM run_removals
    GROUP BY ALL
)
SELECT x.*,
       CASE WHEN status IS NULL THEN 'not_found'
            WHEN status IN ('completed', 'cancelled', 'failed') THEN 'removed'
            ELSE 'active' END AS outcome,
       (SELECT count(*) FROM record_history h
        WHERE h.scan_id = x.scan_id AND h.tenant_id = x.tenant_id) AS retained_rows
FROM requests x LEFT JOIN scan_runs USING (scan_id, tenant_id)
