WITH contacts AS (
    SELECT tenant_id, id AS contact_id,
           nullif(regexp_extract(lower(trim(properties ->> 'email', ' ')), '@([^@]*)$', 1), '') AS email_domain
    FROM live_rows
    WHERE resource = 'contacts'
), companies AS (
    SELECT tenant_id, id, updated_at, properties ->> 'name' AS name,
           regexp_replace(lower(trim(properties ->> 'domain', ' ')), '^www\.', '') AS email_domain
    FROM live_rows
    WHERE resource = 'companies'
)
SELECT tenant_id, contact_id, email_domain, count(id) AS n_candidates,
       first(id ORDER BY updated_at DESC, id) AS company_id,
       first(name ORDER BY updated_at DESC, id) AS company_name
FROM contacts LEFT JOIN companies USING (tenant_id, email_domain)
GROUP BY ALL
