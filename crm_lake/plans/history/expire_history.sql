WITH judged AS (
    SELECT h.*, h.extracted_at >= TIMESTAMPTZ '2025-10-01 00:00:00+00' OR c.scan_id IS NOT NULL AS stays
    FROM record_history h
    LEFT JOIN current_rows c USING (tenant_id, resource, id, updated_at, extracted_at, batch_id, payload)
)
SELECT tenant_id, resource, count(*) FILTER (stays) AS kept_rows, count(*) FILTER (NOT stays) AS expired_rows,
       min(extracted_at) FILTER (stays) AS oldest_kept_at
FROM judged
GROUP BY ALL
