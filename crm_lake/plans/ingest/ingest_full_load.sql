WITH loaded AS (
    SELECT * FROM judged_pages
    WHERE verdict = 'ok'
    QUALIFY page_no = count(next_cursor) OVER (PARTITION BY tenant_id, scan_id, resource ORDER BY page_no
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (page_no, pos, is_kept)
FROM shaped_records SEMI JOIN loaded USING (tenant_id, scan_id, resource, page_no)
