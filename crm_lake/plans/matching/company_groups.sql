WITH RECURSIVE companies AS (
    SELECT tenant_id, id AS company_id FROM live_rows WHERE resource = 'companies'
), listed AS (
    SELECT DISTINCT *
    FROM (SELECT tenant_id, deal_id, money, unnest(company_ids) AS company_id FROM live_deals)
    SEMI JOIN companies USING (tenant_id, company_id)
), links AS (
    SELECT DISTINCT tenant_id, a.company_id AS a, b.company_id AS b
    FROM listed a JOIN listed b USING (tenant_id, deal_id)
), reached AS (
    SELECT tenant_id, company_id, company_id AS a FROM companies
    UNION
    SELECT tenant_id, company_id, b FROM reached JOIN links USING (tenant_id, a)
), grouped AS (
    SELECT tenant_id, company_id, min(a) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
), totals AS (
    SELECT tenant_id, group_id, count(*) AS n_deals, sum(money) AS amount
    FROM (SELECT DISTINCT tenant_id, group_id, deal_id, money FROM listed JOIN grouped USING (tenant_id, company_id))
    GROUP BY ALL
)
SELECT grouped.*, coalesce(n_deals, 0) AS group_deals, coalesce(amount, 0) AS group_amount
FROM grouped LEFT JOIN totals USING (tenant_id, group_id)
