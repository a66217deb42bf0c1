SELECT tenant_id, scan_id, resource, page_no, pos, coalesce(string_split(time_path, '.')[-1], 'none') AS time_field,
       source_time, is_bad, iso_text(source_time) AS iso_text
FROM listed_records
