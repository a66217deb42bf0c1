WITH links AS (
    SELECT tenant_id, stage, is_open, (money::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
           list_unique(company_ids) AS n, unnest(list_distinct(company_ids)) AS id
    FROM live_deals
), shares AS (
    SELECT *, (sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::DECIMAL(30, 0) * 0.01 AS share FROM links
), totals AS (
    SELECT tenant_id, id AS company_id, coalesce(properties ->> 'name', '') AS company_name,
           count(n) AS n_deals,
           coalesce(sum(share) FILTER (stage = 'closed_won'), 0) AS won_amount,
           coalesce(sum(share) FILTER (is_open), 0) AS open_amount
    FROM live_rows LEFT JOIN shares USING (tenant_id, id)
    WHERE resource = 'companies'
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY won_amount DESC, company_id) AS won_rank
FROM totals
