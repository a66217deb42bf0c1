WITH filled AS (
    SELECT tenant_id, m.key AS property, m.value ->> '$' AS stated
    FROM (SELECT tenant_id, unnest(members(properties)) AS m FROM live_deals)
    WHERE stated <> ''
)
SELECT tenant_id, property, value_type, count(stated) AS n_filled,
       count(stated) FILTER (
           CASE value_type
               WHEN 'number' THEN as_number(stated) IS NULL
               WHEN 'datetime' THEN millis_time(text_millis(stated)) IS NULL
               WHEN 'bool' THEN stated NOT IN ('true', 'false')
               WHEN 'enumeration' THEN NOT list_contains(coalesce(choices, []), stated)
           END) AS n_invalid,
       CASE WHEN value_type IS NULL THEN 'undeclared' WHEN n_filled = 0 THEN 'unused' ELSE 'used' END AS outcome
FROM filled FULL JOIN property_definitions USING (tenant_id, property)
GROUP BY tenant_id, property, value_type
