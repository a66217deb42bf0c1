WITH commits AS (
    SELECT *, page_no = count(next_cursor) OVER (PARTITION BY tenant_id, scan_id, resource ORDER BY page_no
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS confirmed
    FROM (SELECT DISTINCT * FROM page_commits)
)
SELECT tenant_id, scan_id, resource, count(*) FILTER (confirmed) AS n_pages,
       coalesce(sum(n_records) FILTER (confirmed), 0)::BIGINT AS n_records,
       last(next_cursor ORDER BY page_no) FILTER (confirmed) AS next_cursor,
       bool_or(confirmed AND commits.next_cursor IS NULL) AS done,
       max(max_updated_at) FILTER (confirmed) AS high_water_at, count(*) FILTER (NOT confirmed) AS n_waiting
FROM commits
GROUP BY tenant_id, scan_id, resource
