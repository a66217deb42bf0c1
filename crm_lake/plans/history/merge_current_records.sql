WITH arrivals AS (
    SELECT tenant_id, resource, id, min(extracted_at) AS first_at, max(extracted_at) AS last_at,
           TIMESTAMPTZ '2025-11-01 00:00:00+00' AS cutoff
    FROM record_history
    GROUP BY tenant_id, resource, id
)
SELECT tenant_id, resource, id, properties, payload, company_ids, archived, scan_id, updated_at,
       CASE WHEN first_at >= cutoff THEN 'inserted'
            WHEN extracted_at >= cutoff THEN 'updated'
            WHEN last_at >= cutoff THEN 'ignored'
            ELSE 'untouched' END AS outcome
FROM current_rows JOIN arrivals USING (tenant_id, resource, id)
