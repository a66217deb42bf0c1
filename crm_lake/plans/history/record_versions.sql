WITH changes AS (
    SELECT * FROM version_rows
    QUALIFY payload IS DISTINCT FROM lag(payload) OVER (PARTITION BY tenant_id, resource, id ORDER BY updated_at)
)
SELECT tenant_id, resource, id, row_number() OVER record AS version_no,
       updated_at AS valid_from, lead(updated_at) OVER record AS valid_to, archived, scan_id, payload
FROM changes
WINDOW record AS (PARTITION BY tenant_id, resource, id ORDER BY updated_at)
