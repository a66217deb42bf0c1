WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY tenant_id, scan_id ORDER BY page_no, pos) + 99) // 100 AS out_page
    FROM good_records
    WHERE resource = 'deals' AND NOT archived
)
SELECT tenant_id, scan_id, page_no, pos, id, out_page, m.key AS property, m.value ->> '$' AS value
FROM (SELECT *, unnest(members(properties)) AS m FROM paged)
WHERE m.key IN ('dealname', 'amount', 'dealstage', 'pipeline', 'closedate', 'createdate',
                'hs_lastmodifieddate', 'dealtype', 'description')
