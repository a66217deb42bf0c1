SELECT tenant_id, row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC, scan_id) AS list_no,
       scan_id, status, page_size, created_at, error,
       (SELECT sum(n_records) FROM run_progress p WHERE p.scan_id = r.scan_id)::BIGINT AS n_records
FROM visible_runs r
QUALIFY list_no <= 20
