WITH deals AS (
    SELECT tenant_id, scan_id, page_no, pos, id AS deal_id, record FROM good_records WHERE resource = 'deals'
), lists AS (
    SELECT tenant_id, scan_id, page_no, pos, -1::BIGINT AS assoc_page_no, deal_id,
           list_transform(elements(json_extract(record, '$.associations.companies.results')),
                          lambda entry: entry ->> '$.id') AS ids
    FROM deals
    UNION ALL
    SELECT tenant_id, scan_id, page_no, pos, assoc_page_no, deal_id, ids
    FROM deals JOIN read_continuations USING (tenant_id, scan_id, page_no, deal_id)
)
SELECT * FROM (SELECT tenant_id, scan_id, page_no, pos, assoc_page_no, unnest(range(len(ids))) AS entry_no,
                      deal_id, unnest(ids) AS company_id
               FROM lists)
WHERE company_id IS NOT NULL
