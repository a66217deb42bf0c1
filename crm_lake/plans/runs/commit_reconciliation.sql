WITH due AS (
    SELECT DISTINCT tenant_id, scan_id, resource,
           sha256(concat_ws(chr(0), tenant_id, scan_id, resource, page_no)) AS batch_id,
           page_no, n_records AS committed_rows
    FROM page_commits
), held AS (
    SELECT tenant_id, scan_id, resource, batch_id, count(*) AS n FROM record_history GROUP BY ALL
)
SELECT * EXCLUDE (n), coalesce(n, 0) AS stored_rows,
       CASE WHEN committed_rows IS NULL THEN 'uncommitted'
            WHEN stored_rows < committed_rows THEN 'short'
            ELSE 'surplus' END AS problem
FROM due FULL JOIN held USING (tenant_id, scan_id, resource, batch_id)
WHERE committed_rows IS DISTINCT FROM coalesce(n, 0)
