WITH ended AS (
    SELECT tenant_id, scan_id, resource, max(newest) AS newest
    FROM loaded_pages
    GROUP BY ALL
    HAVING bool_or(next_cursor IS NULL)
), completing AS (
    SELECT * FROM run_resources JOIN ended USING (tenant_id, scan_id, resource)
    WHERE status IN ('pending', 'running')
    QUALIFY count(*) OVER (PARTITION BY scan_id) = len(resources)
), offers AS (
    SELECT tenant_id, resource, max(least(newest, cut_to_millis(created_at))) AS offer
    FROM completing
    WHERE newest IS NOT NULL
    GROUP BY ALL
)
SELECT tenant_id, resource, w.watermark_at AS previous_at, greatest(w.watermark_at, offer) AS watermark_at
FROM sync_watermarks w FULL JOIN offers USING (tenant_id, resource)
