SELECT tenant_id, scan_id, resource, watermark_at,
       count(*) FILTER (NOT is_good) AS n_rejected,
       count(*) FILTER (is_good AND source_time IS NULL) AS n_undated,
       count(*) FILTER (is_good AND source_time < watermark_at) AS n_stale,
       count(*) FILTER (is_good AND source_time = watermark_at) AS n_equal,
       count(source_time) FILTER (is_good AND (watermark_at IS NULL OR source_time > watermark_at)) AS n_newer,
       n_undated + n_equal + n_newer AS n_kept,
       greatest(watermark_at, max(source_time) FILTER (is_good)) AS high_water_at
FROM (SELECT DISTINCT tenant_id, scan_id, resource FROM api_pages)
LEFT JOIN sync_watermarks USING (tenant_id, resource)
LEFT JOIN listed_records USING (tenant_id, scan_id, resource)
GROUP BY tenant_id, scan_id, resource, watermark_at
