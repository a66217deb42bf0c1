WITH RECURSIVE contacts AS (
    SELECT tenant_id, id, lower(trim(properties ->> 'email', ' ')) AS email,
           regexp_replace(properties ->> 'phone', '[^0-9]', '', 'g') AS phone
    FROM live_rows
    WHERE resource = 'contacts'
), links AS (
    SELECT tenant_id, a.id AS a, b.id AS b FROM contacts a JOIN contacts b USING (tenant_id, email)
    WHERE contains(email, '@')
    UNION
    SELECT tenant_id, a.id, b.id FROM contacts a JOIN contacts b USING (tenant_id, phone)
    WHERE length(phone) >= 7
), reached AS (
    SELECT tenant_id, id AS contact_id, id AS a FROM contacts
    UNION
    SELECT tenant_id, contact_id, b FROM reached JOIN links USING (tenant_id, a)
)
SELECT tenant_id, contact_id, min(a) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
