WITH steps AS (
    SELECT tenant_id, resource, id, updated_at AS changed_at, properties,
           lag(properties) OVER (PARTITION BY tenant_id, resource, id ORDER BY updated_at) AS earlier
    FROM version_rows
    WHERE resource IN ('contacts', 'companies', 'deals', 'tickets', 'line_items')
    QUALIFY earlier IS NOT NULL
), old_values AS (
    SELECT tenant_id, resource, id, changed_at, m.key AS property, m.value ->> '$' AS old_value
    FROM (SELECT *, unnest(members(earlier)) AS m FROM steps)
), new_values AS (
    SELECT tenant_id, resource, id, changed_at, m.key AS property, m.value ->> '$' AS new_value
    FROM (SELECT *, unnest(members(properties)) AS m FROM steps)
)
SELECT * FROM old_values FULL JOIN new_values USING (tenant_id, resource, id, changed_at, property)
WHERE old_value IS DISTINCT FROM new_value AND property NOT IN ('hs_lastmodifieddate', 'lastmodifieddate')
