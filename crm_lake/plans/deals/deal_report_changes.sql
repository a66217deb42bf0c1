WITH earlier AS (SELECT DISTINCT * FROM report_of('history_at_snapshot')),
     later AS (SELECT DISTINCT * FROM report_of('record_history'))
SELECT *, 'insert' AS change_type FROM later ANTI JOIN earlier USING (tenant_id, deal_id, company_id)
UNION ALL
SELECT *, 'delete' FROM earlier ANTI JOIN later USING (tenant_id, deal_id, company_id)
UNION ALL
SELECT *, 'update'
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier) SEMI JOIN earlier USING (tenant_id, deal_id, company_id)
