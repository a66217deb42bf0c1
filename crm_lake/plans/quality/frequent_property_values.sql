WITH stated AS (
    SELECT resource, m.key AS property, m.value ->> '$' AS value
    FROM (SELECT resource, unnest(members(properties)) AS m FROM live_rows
          WHERE resource IN ('contacts', 'companies', 'deals', 'tickets', 'line_items'))
)
SELECT resource, property, value, (sum(count(*)) OVER (PARTITION BY resource, property))::BIGINT AS n_values,
       count(*) AS approx_count
FROM stated
WHERE value IS NOT NULL
GROUP BY resource, property, value
QUALIFY approx_count * 50 >= n_values
