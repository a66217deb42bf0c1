WITH months AS (
    SELECT unnest(['2025-07', '2025-08', '2025-09', '2025-10', '2025-11', '2025-12']) AS month
), states AS (
    SELECT * FROM record_history JOIN months ON strftime(utc(updated_at), '%Y-%m') <= month
    WHERE resource = 'deals'
    QUALIFY row_number() OVER (PARTITION BY tenant_id, id, month
                               ORDER BY updated_at DESC, extracted_at DESC, batch_id DESC, payload DESC) = 1
)
SELECT tenant_id, month, coalesce(properties ->> 'dealstage', '') AS deal_stage,
       count(*) AS n_deals, sum(as_money(properties ->> 'amount')) AS total_amount
FROM states
WHERE NOT archived
GROUP BY ALL
