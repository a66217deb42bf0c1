SELECT d.tenant_id, pipeline_id, coalesce(stage, '') AS deal_stage,
       coalesce(p.properties ->> 'label', '') AS pipeline_name,
       count(*) AS n_deals, count(money) AS n_priced, sum(money) AS total_amount
FROM live_deals d
LEFT JOIN live_rows p ON p.resource = 'pipelines' AND p.tenant_id = d.tenant_id AND p.id = d.pipeline_id
GROUP BY ALL
