SELECT tenant_id, resource, count(*) AS stored_rows, count(DISTINCT h.batch_id) AS n_batches,
       count(DISTINCT id) AS current_rows, count(DISTINCT id) FILTER (NOT c.archived) AS live_rows,
       count(*) - count(DISTINCT (h.batch_id, id)) AS repeated_rows
FROM record_history h JOIN current_rows c USING (tenant_id, resource, id)
GROUP BY tenant_id, resource
