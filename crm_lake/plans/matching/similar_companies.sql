WITH names AS (
    SELECT tenant_id, id, trim(regexp_replace(lower(properties ->> 'name'), ' +', ' ', 'g'), ' ') AS name
    FROM live_rows
    WHERE resource = 'companies'
), grams AS (
    SELECT DISTINCT tenant_id, id, substring(name, unnest(range(1, length(name) - 1)), 3) AS gram FROM names
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY tenant_id, id) AS size FROM grams
)
SELECT tenant_id, a.id AS company_a, b.id AS company_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (tenant_id, gram)
WHERE a.id < b.id
GROUP BY tenant_id, a.id, b.id, a.size, b.size
HAVING similarity >= 0.7
