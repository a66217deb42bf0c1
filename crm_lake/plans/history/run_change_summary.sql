WITH loads AS (
    SELECT *, lag(payload) OVER record AS earlier, lag(archived) OVER record AS was_archived
    FROM record_history
    WINDOW record AS (PARTITION BY tenant_id, resource, id ORDER BY extracted_at, updated_at, batch_id, payload)
)
SELECT tenant_id, scan_id, resource,
       count(*) FILTER (earlier IS NULL) AS n_new,
       count(*) FILTER (earlier <> payload) AS n_changed,
       count(*) FILTER (earlier = payload) AS n_unchanged,
       count(*) FILTER (archived AND NOT was_archived) AS n_archived,
       count(*) FILTER (was_archived AND NOT archived) AS n_restored
FROM loads
GROUP BY ALL
