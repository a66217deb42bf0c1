WITH points AS (
    SELECT tenant_id, scan_id, resource, next_page_no, last_cursor AS request_cursor,
           sha256(concat_ws(chr(0), tenant_id, scan_id, resource, next_page_no)) AS batch_id
    FROM run_progress SEMI JOIN visible_runs USING (scan_id)
    WHERE status IN ('pending', 'running', 'paused', 'failed') AND NOT done
)
SELECT p.*, (SELECT count(*) FROM record_history h WHERE h.batch_id = p.batch_id) AS leftover_rows, watermark_at
FROM points p LEFT JOIN sync_watermarks USING (tenant_id, resource)
