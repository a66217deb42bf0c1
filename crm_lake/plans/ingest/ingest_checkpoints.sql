WITH chains AS (
    SELECT tenant_id, scan_id, resource, count(page_no) AS n_pages, coalesce(sum(n_kept), 0)::BIGINT AS n_records,
           last(next_cursor ORDER BY page_no) AS next_cursor, c.watermark_at,
           greatest(c.watermark_at, max(newest)) AS high_water_at
    FROM (SELECT DISTINCT tenant_id, scan_id, resource, watermark_at FROM judged_pages) c
    LEFT JOIN loaded_pages USING (tenant_id, scan_id, resource)
    GROUP BY tenant_id, scan_id, resource, c.watermark_at
)
SELECT chains.*,
       CASE WHEN n_pages > 0 AND next_cursor IS NULL THEN 'done'
            WHEN NOT is_sound THEN 'failed'
            ELSE 'waiting' END AS outcome
FROM chains
LEFT JOIN (SELECT tenant_id, scan_id, resource, page_no AS n_pages, is_sound FROM judged_pages)
    USING (tenant_id, scan_id, resource, n_pages)
