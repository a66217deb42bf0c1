SELECT tenant_id, scan_id, created_at, count(*) AS n_resources,
       sum(n_pages)::BIGINT AS n_pages, sum(n_records)::BIGINT AS n_records, max(finished_at) AS finished_at,
       first(resource ORDER BY p.n_records DESC, resource) FILTER (p.n_records > 0) AS largest_resource
FROM run_progress p SEMI JOIN visible_runs USING (scan_id)
WHERE status = 'completed'
GROUP BY tenant_id, scan_id, created_at
