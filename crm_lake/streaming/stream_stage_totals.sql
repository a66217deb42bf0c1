SELECT tenant_id, coalesce(stage, '') AS deal_stage, count(*) AS n_deals, coalesce(sum(money), 0) AS total_amount
FROM live_deals
GROUP BY ALL
