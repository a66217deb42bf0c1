WITH compared AS (
    SELECT *, coalesce(lag(page_no) OVER chain = page_no - 1, false) AS has_previous,
           coalesce(lead(page_no) OVER chain = page_no + 1, false) AS has_following,
           lag(n_listed) OVER chain AS previous_size, lag(next_cursor) OVER chain AS previous_cursor,
           list(request_cursor) OVER (chain ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS requested
    FROM read_pages
    WINDOW chain AS (PARTITION BY tenant_id, scan_id, resource ORDER BY page_no)
), checked AS (
    SELECT *, unnest([
        CASE WHEN next_cursor = request_cursor THEN 'own_cursor' END,
        CASE WHEN list_contains(requested, next_cursor) THEN 'cycle' END,
        CASE WHEN page_no > 0 AND NOT has_previous THEN 'gap' END,
        CASE WHEN has_previous AND previous_size IS NOT NULL AND previous_cursor IS NULL THEN 'after_end' END,
        CASE WHEN has_previous AND previous_cursor IS NOT NULL
                  AND request_cursor IS DISTINCT FROM previous_cursor THEN 'mismatch' END,
        CASE WHEN next_cursor IS NOT NULL AND NOT has_following THEN 'dangling' END]) AS problem
    FROM compared
)
SELECT tenant_id, scan_id, resource, page_no, problem, request_cursor, next_cursor
FROM checked
WHERE problem IS NOT NULL
