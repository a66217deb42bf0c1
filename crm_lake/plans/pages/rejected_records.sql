SELECT tenant_id, scan_id, resource, page_no, pos, id,
       CASE WHEN is_bad THEN 'bad_time' ELSE 'no_id' END AS reason,
       CASE WHEN is_bad THEN stated ->> '$' END AS time_text,
       coalesce(json_normalize(record)::VARCHAR, 'null') AS record_json
FROM listed_records
WHERE NOT is_good
