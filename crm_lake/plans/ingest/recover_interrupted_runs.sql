WITH loaded AS (
    SELECT * FROM resumed_pages WHERE status IN ('pending', 'running')
), chains AS (
    SELECT tenant_id, scan_id, resource, r.status, count(l.page_no) AS pages, coalesce(sum(n_kept), 0) AS records,
           done OR count(l.page_no) > count(next_cursor) AS has_ended, next_page_no + count(l.page_no) AS page_no
    FROM run_progress r LEFT JOIN loaded l USING (tenant_id, scan_id, resource)
    WHERE r.status IN ('pending', 'running', 'pausing', 'cancelling')
    GROUP BY tenant_id, scan_id, resource, r.status, done, next_page_no
), untouched AS (
    SELECT tenant_id, scan_id, count(*) AS n_untouched
    FROM record_history
    WHERE batch_id NOT IN (SELECT batch_id FROM loaded WHERE n_kept > 0)
    GROUP BY ALL
)
SELECT scan_id, tenant_id,
       CASE WHEN c.status = 'pausing' THEN 'paused'
            WHEN c.status = 'cancelling' THEN 'cancelled'
            WHEN bool_or(NOT has_ended AND NOT is_sound) THEN 'failed'
            WHEN bool_and(has_ended) THEN 'completed'
            ELSE 'running' END AS status,
       sum(pages)::BIGINT AS pages_loaded, sum(records)::BIGINT AS records_loaded,
       coalesce(n_untouched, 0) + records_loaded AS stored_rows
FROM chains c
LEFT JOIN judged_pages USING (tenant_id, scan_id, resource, page_no)
LEFT JOIN untouched USING (tenant_id, scan_id)
GROUP BY scan_id, tenant_id, c.status, n_untouched
