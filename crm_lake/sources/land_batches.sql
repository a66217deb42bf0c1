SELECT batch_id, resource,
       strftime(utc(extracted_at), '%Y') AS year, strftime(utc(extracted_at), '%m') AS month,
       sha256(tenant_id) AS tenant, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id
FROM good_records
GROUP BY ALL
