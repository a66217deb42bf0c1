SELECT tenant_id, resource, max(watermark_at) AS previous_at, min(source_time) AS watermark_at, count(*) AS n_missed
FROM missed_changes
GROUP BY tenant_id, resource
