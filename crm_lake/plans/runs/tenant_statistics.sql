WITH statuses AS (
    SELECT tenant_id, status, count(DISTINCT scan_id) AS n_runs, sum(n_records)::BIGINT AS n_records
    FROM run_progress SEMI JOIN visible_runs USING (scan_id)
    GROUP BY ALL
)
SELECT *, (sum(n_runs) OVER tenant)::BIGINT AS tenant_runs, (sum(n_records) OVER tenant)::BIGINT AS tenant_records
FROM statuses
WINDOW tenant AS (PARTITION BY tenant_id)
