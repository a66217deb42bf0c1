WITH RECURSIVE answers AS (
    SELECT tenant_id, scan_id, resource, request_cursor, next_cursor, n_listed FROM read_pages
    QUALIFY row_number() OVER (PARTITION BY tenant_id, scan_id, resource, request_cursor ORDER BY page_no) = 1
), steps AS (
    SELECT *, 0::BIGINT AS step_no, []::VARCHAR[] AS requested FROM answers WHERE request_cursor IS NULL
    UNION ALL
    SELECT a.*, step_no + 1, list_append(requested, a.request_cursor)
    FROM steps s JOIN answers a USING (tenant_id, scan_id, resource)
    WHERE a.request_cursor = s.next_cursor AND NOT list_contains(requested, s.next_cursor)
)
SELECT tenant_id, scan_id, resource, step_no, request_cursor, next_cursor, n_listed AS n_records,
       CASE WHEN n_listed IS NULL THEN 'unreadable'
            WHEN next_cursor IS NULL THEN 'last'
            WHEN list_contains(requested, next_cursor) THEN 'loop'
            WHEN step_no = max(step_no) OVER (PARTITION BY tenant_id, scan_id, resource) THEN 'unanswered'
            ELSE 'more' END AS outcome
FROM steps
