WITH readings AS (
    SELECT 'before' AS phase, * FROM history_at_snapshot UNION ALL SELECT 'after', * FROM record_history
), reports AS (
    SELECT 'before' AS phase, * FROM report_of('history_at_snapshot')
    UNION ALL SELECT 'after', * FROM report_of('record_history')
)
SELECT phase, tenant_id, stored_rows, n_current AS current_rows, coalesce(report_rows, 0) AS report_rows,
       coalesce(named_rows, 0) AS named_rows, newest_extracted_at
FROM (SELECT phase, tenant_id, count(*) AS stored_rows, count(DISTINCT (resource, id)) AS n_current,
             max(extracted_at) AS newest_extracted_at
      FROM readings GROUP BY ALL)
LEFT JOIN (SELECT phase, tenant_id, count(*) AS report_rows, count(*) FILTER (company_name <> '') AS named_rows
           FROM reports GROUP BY ALL) USING (phase, tenant_id)
