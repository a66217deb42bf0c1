SELECT tenant_id, deal_id, deal_name, amount, company_name, pipeline_name
FROM report_of('record_history')
WHERE tenant_id = 'org-marrowfen'
