SELECT tenant_id, scan_id, resource, status, error, n_pages, n_records, last_cursor AS next_cursor, done,
       max_updated_at, (sum(n_records) OVER (PARTITION BY scan_id))::BIGINT AS run_records
FROM run_progress SEMI JOIN visible_runs USING (scan_id)
