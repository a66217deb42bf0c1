WITH tickets AS (
    SELECT tenant_id, coalesce(properties ->> 'hs_pipeline', '') AS q,
           upper(coalesce(properties ->> 'hs_ticket_priority', '')) AS p,
           (epoch_ms(TIMESTAMP '2026-01-03') - epoch_ms(as_time(json_extract(payload, '$.createdAt'))))
               / 86400000 AS age
    FROM live_rows
    WHERE resource = 'tickets' AND (properties ->> 'hs_pipeline_stage') IS DISTINCT FROM 'closed'
)
SELECT tenant_id, (grouping(q) + grouping(p))::INT AS subtotal_level,
       coalesce(q, 'all') AS queue, coalesce(p, 'all') AS priority,
       count(*) AS n_open, count(*) FILTER (age > 30) AS n_over_30_days,
       avg(age) AS mean_age_days, max(age) AS max_age_days
FROM tickets
GROUP BY tenant_id, ROLLUP (q, p)
