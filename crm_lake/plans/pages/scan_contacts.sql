SELECT tenant_id, scan_id, page_no, pos, id, archived, source_time,
       properties ->> 'firstname' AS firstname, properties ->> 'lastname' AS lastname,
       properties ->> 'email' AS email, properties ->> 'phone' AS phone, properties ->> 'company' AS company,
       properties ->> 'lastmodifieddate' AS lastmodifieddate
FROM good_records
WHERE resource = 'contacts'
