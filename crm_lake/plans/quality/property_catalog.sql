WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY tenant_id, resource) AS feed_size FROM current_rows
)
SELECT tenant_id, resource, m.key AS property, count(*) AS n_records,
       count(*) FILTER ((m.value ->> '$') <> '') AS n_filled, n_filled / feed_size AS fill_rate
FROM (SELECT *, unnest(members(properties)) AS m FROM sized)
GROUP BY tenant_id, resource, property, feed_size
