WITH marked AS (
    SELECT *, min(extracted_at) OVER (PARTITION BY tenant_id, resource) AS feed_began_at,
           rank() OVER (PARTITION BY tenant_id, resource, id
                        ORDER BY updated_at DESC, extracted_at DESC, batch_id DESC, payload DESC) = 1 AS is_current
    FROM record_history
), typed AS (
    SELECT *, m.key AS property,
           CASE json_type(m.value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
    FROM (SELECT *, unnest(members(properties)) AS m FROM marked)
    WHERE json_type(m.value) <> 'NULL'
)
SELECT tenant_id, resource, property, json_type, count(*) AS n_rows,
       min(extracted_at) AS first_seen_at, max(extracted_at) AS last_seen_at,
       first_seen_at > feed_began_at AS is_added,
       count(*) OVER (PARTITION BY tenant_id, resource, property) > 1 AS is_mixed,
       NOT bool_or(is_current) AS is_gone
FROM typed
GROUP BY tenant_id, resource, property, json_type, feed_began_at
