SELECT tenant_id, resource, id, h.extracted_at, h.updated_at, max(e.updated_at) AS newest_known_at,
       epoch_ms(max(e.updated_at)) - epoch_ms(h.updated_at) AS behind_ms
FROM record_history h JOIN record_history e USING (tenant_id, resource, id)
WHERE e.extracted_at < h.extracted_at AND e.updated_at > h.updated_at
GROUP BY tenant_id, resource, id, h.extracted_at, h.updated_at
