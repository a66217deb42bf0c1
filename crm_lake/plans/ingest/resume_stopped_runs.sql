WITH resumed AS (
    SELECT scan_id FROM scan_runs r
    WHERE status IN ('paused', 'failed')
      AND NOT EXISTS (SELECT 1 FROM scan_runs other
                      WHERE other.tenant_id = r.tenant_id AND other.scan_id <> r.scan_id
                        AND other.status NOT IN ('completed', 'cancelled', 'failed')
                        AND list_has_any(other.resources, r.resources))
)
SELECT tenant_id, scan_id, resource, page_no, pos, id, updated_at, batch_id
FROM shaped_records
SEMI JOIN resumed USING (scan_id)
SEMI JOIN resumed_pages USING (tenant_id, scan_id, resource, page_no)
WHERE is_kept
