WITH stages AS (
    SELECT *, unnest(CASE WHEN len(entries) > 0 THEN range(len(entries)) ELSE [-1] END) AS stage_no
    FROM (SELECT *, elements(json_extract(record, '$.stages')) AS entries
          FROM good_records WHERE resource = 'pipelines')
)
SELECT tenant_id, scan_id, page_no, pos, id, archived, source_time, record ->> 'label' AS label, stage_no,
       entries[stage_no + 1] ->> '$.id' AS stage_id, entries[stage_no + 1] ->> '$.label' AS stage_label,
       as_number(entries[stage_no + 1] ->> '$.metadata.probability') AS probability
FROM stages
