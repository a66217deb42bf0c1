SELECT * EXCLUDE (page_no, pos, is_kept)
FROM shaped_records
SEMI JOIN (SELECT * FROM judged_pages WHERE is_sound) USING (tenant_id, scan_id, resource, page_no)
WHERE is_kept
