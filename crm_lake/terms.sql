-- The terms that the jobs' DuckDB statements share. Each is defined before it is used.

-- Values

CREATE MACRO as_number(text_value) AS
CASE WHEN regexp_full_match(text_value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(text_value AS DOUBLE))
     THEN TRY_CAST(text_value AS DOUBLE) END;

CREATE MACRO as_money(text_value) AS
CASE WHEN abs(as_number(text_value)) < 0.001 THEN 0
     WHEN abs(as_number(text_value)) < 1e15 THEN TRY_CAST(text_value AS DECIMAL(18, 2)) END;

CREATE MACRO text_millis(text_value) AS
CASE WHEN regexp_full_match(text_value, '[0-9]+') THEN TRY_CAST(text_value AS BIGINT)
     WHEN text_value NOT LIKE '0000%' AND regexp_full_match(
            text_value,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
     THEN epoch_ms(TRY_CAST(left(text_value, 19) AS TIMESTAMP))
          + rpad(regexp_extract(text_value, '\.(\d{1,3})', 1), 3, '0')::BIGINT
          - coalesce(TRY_CAST(regexp_replace(text_value, '.*([+-]\d\d):\d\d$', '\1') AS BIGINT), 0) * 3600000
          - coalesce(TRY_CAST(regexp_replace(text_value, '.*([+-])\d\d:(\d\d)$', '\1\2') AS BIGINT), 0) * 60000
END;

CREATE MACRO millis_time(millis) AS
CASE WHEN millis BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamptz(millis * 1000) END;

CREATE MACRO as_time(json_value) AS
millis_time(CASE WHEN json_type(json_value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 THEN TRY_CAST(floor(TRY_CAST(json_value ->> '$' AS DOUBLE)) AS BIGINT)
                 ELSE text_millis(json_value ->> '$') END);

CREATE MACRO utc(time_value) AS make_timestamp(epoch_us(time_value));

CREATE MACRO iso_text(time_value) AS strftime(utc(time_value), '%Y-%m-%dT%H:%M:%S.%g+00:00');

CREATE MACRO cut_to_millis(time_value) AS make_timestamptz(epoch_us(time_value) // 1000 * 1000);

CREATE MACRO elements(json_value) AS
CASE WHEN json_type(json_value) = 'ARRAY' THEN json_extract(json_value, '$[*]') END;

CREATE MACRO members(json_value) AS
CASE WHEN json_type(json_value) = 'OBJECT' THEN map_entries(CAST(json(json_value) AS MAP(VARCHAR, JSON))) END;

CREATE MACRO is_stated(json_value) AS coalesce(json_value::VARCHAR NOT IN ('null', '""', '0', '0.0', '-0.0'), false);

-- Stored records

CREATE VIEW current_rows AS
SELECT * FROM record_history
QUALIFY row_number() OVER (PARTITION BY tenant_id, resource, id
                           ORDER BY updated_at DESC, extracted_at DESC, batch_id DESC, payload DESC) = 1;

CREATE VIEW live_rows AS SELECT * FROM current_rows WHERE NOT archived;

CREATE VIEW version_rows AS
SELECT * FROM record_history
QUALIFY row_number() OVER (PARTITION BY tenant_id, resource, id, updated_at
                           ORDER BY extracted_at DESC, batch_id DESC, payload DESC) = 1;

CREATE VIEW live_deals AS
SELECT tenant_id, id AS deal_id, properties, company_ids,
       properties ->> 'dealstage' AS stage,
       coalesce(properties ->> 'pipeline', '') AS pipeline_id,
       as_money(properties ->> 'amount') AS money,
       coalesce(properties ->> 'dealstage', '') NOT IN ('closed_won', 'closed_lost') AS is_open
FROM live_rows WHERE resource = 'deals';

CREATE VIEW live_engagements AS
SELECT tenant_id, id AS engagement_id,
       payload ->> '$.engagement.type' AS engagement_type,
       payload ->> '$.engagement.ownerId' AS owner_id,
       as_time(json_extract(payload, '$.engagement.timestamp')) AS occurred_at,
       list_distinct(json_extract_string(payload, '$.associations.dealIds[*]')) AS deal_ids
FROM live_rows WHERE resource = 'engagements';

-- Runs

CREATE VIEW visible_runs AS
SELECT * FROM scan_runs r
WHERE status NOT IN ('completed', 'cancelled', 'failed')
   OR NOT EXISTS (SELECT 1 FROM run_removals x WHERE x.scan_id = r.scan_id AND x.tenant_id = r.tenant_id);

CREATE VIEW run_resources AS SELECT *, unnest(resources) AS resource FROM scan_runs;

CREATE VIEW run_progress AS
SELECT tenant_id, scan_id, resource, status, error, created_at,
       count(page_no) AS n_pages,
       coalesce(sum(n_records), 0)::BIGINT AS n_records,
       coalesce(max(page_no) + 1, 0) AS next_page_no,
       last(next_cursor ORDER BY page_no) AS last_cursor,
       n_pages > 0 AND last_cursor IS NULL AS done,
       max(max_updated_at) AS max_updated_at,
       max(committed_at) AS finished_at
FROM run_resources LEFT JOIN (SELECT DISTINCT * FROM page_commits) USING (tenant_id, scan_id, resource)
GROUP BY tenant_id, scan_id, resource, status, error, created_at;

-- Captured pages

CREATE VIEW read_pages AS
SELECT tenant_id, scan_id, resource, page_no, request_cursor, extracted_at,
       sha256(concat_ws(chr(0), tenant_id, scan_id, resource, page_no)) AS batch_id,
       elements(json_extract(document, '$.results')) AS results,
       len(results) AS n_listed,
       CASE WHEN results IS NULL THEN NULL
            WHEN resource <> 'engagements' THEN document ->> '$.paging.next.after'
            WHEN (document ->> '$.hasMore') = 'true' THEN document ->> '$.offset' END AS next_cursor
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_pages);

CREATE VIEW listed_elements AS
SELECT *,
       CASE WHEN json_exists(record, '$.id') THEN record ->> '$.id' ELSE record ->> '$.engagement.id' END AS id,
       coalesce((record ->> '$.archived') = 'true', false) AS archived,
       CASE WHEN json_exists(record, '$.properties')
            THEN coalesce(json_extract(record, '$.properties'), 'null') ELSE record END AS properties,
       CASE WHEN is_stated(json_extract(record, '$.updatedAt')) THEN '$.updatedAt'
            WHEN is_stated(json_extract(record, '$.properties.hs_lastmodifieddate'))
            THEN '$.properties.hs_lastmodifieddate'
            WHEN is_stated(json_extract(record, '$.properties.lastmodifieddate'))
            THEN '$.properties.lastmodifieddate'
            WHEN (record ->> '$.engagement.lastUpdated') IS NOT NULL THEN '$.engagement.lastUpdated'
       END AS time_path
FROM (SELECT tenant_id, scan_id, resource, page_no, extracted_at, batch_id,
             unnest(range(n_listed)) AS pos, unnest(results) AS record
      FROM read_pages);

CREATE VIEW listed_records AS
SELECT *, time_path IS NOT NULL AND source_time IS NULL AS is_bad, id IS NOT NULL AND NOT is_bad AS is_good
FROM (SELECT *, as_time(stated) AS source_time
      FROM (SELECT *, json_extract(record, time_path) AS stated FROM listed_elements));

CREATE VIEW good_records AS SELECT * FROM listed_records WHERE is_good;

CREATE VIEW read_continuations AS
SELECT tenant_id, scan_id, page_no, deal_id, assoc_page_no, request_cursor,
       list_transform(elements(json_extract(document, '$.results')), lambda entry: entry ->> '$.id') AS ids,
       CASE WHEN ids IS NOT NULL THEN document ->> '$.paging.next.after' END AS next_cursor
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM association_pages);

CREATE VIEW continued_lists AS
SELECT tenant_id, scan_id, 'deals' AS resource, page_no, deal_id AS id,
       count(*) AS n_continuations,
       flatten(list(coalesce(ids, []) ORDER BY assoc_page_no)) AS further_ids,
       CASE WHEN bool_or(ids IS NULL) THEN 'unreadable'
            WHEN bool_or(list_contains(requested, next_cursor)) THEN 'loop'
            WHEN last(next_cursor ORDER BY assoc_page_no) IS NOT NULL THEN 'unfinished'
            ELSE 'complete' END AS continued_outcome
FROM (SELECT *, list(request_cursor) OVER (PARTITION BY tenant_id, scan_id, page_no, deal_id
                                           ORDER BY assoc_page_no) AS requested
      FROM read_continuations)
GROUP BY tenant_id, scan_id, page_no, deal_id;

CREATE VIEW linked_records AS
SELECT *,
       list_filter(coalesce(json_extract_string(record, '$.associations.companies.results[*].id'), []),
                   lambda entry: entry IS NOT NULL) AS embedded_ids,
       list_filter(list_concat(embedded_ids, further_ids), lambda entry: entry IS NOT NULL) AS company_ids,
       coalesce(continued_outcome,
                CASE WHEN resource = 'deals' AND (record ->> '$.associations.companies.paging.next.after') IS NOT NULL
                     THEN 'unfinished' ELSE 'complete' END) AS list_outcome
FROM listed_records LEFT JOIN continued_lists USING (tenant_id, scan_id, resource, page_no, id);

CREATE VIEW shaped_records AS
SELECT page_no, pos, coalesce(source_time >= watermark_at, true) AS is_kept,
       id, resource, json_normalize(properties)::VARCHAR AS properties, json_normalize(record)::VARCHAR AS payload,
       company_ids, archived, scan_id, tenant_id, coalesce(source_time, extracted_at) AS updated_at,
       extracted_at, batch_id
FROM linked_records LEFT JOIN sync_watermarks USING (tenant_id, resource)
WHERE is_good;

-- Loads. A page's verdict ignores watermarks, whereas is_sound forgives a dropped record its id.

CREATE VIEW judged_pages AS
SELECT tenant_id, scan_id, resource, page_no, p.extracted_at, p.batch_id, next_cursor, n_listed, watermark_at,
       count(pos) FILTER (coalesce(source_time >= watermark_at, true)) AS n_kept,
       count(id) FILTER (coalesce(source_time >= watermark_at, true)) AS n_kept_ids,
       max(source_time) AS newest,
       CASE WHEN n_listed IS NULL THEN 'unreadable'
            WHEN next_cursor = request_cursor THEN 'own_cursor'
            WHEN bool_or(list_outcome <> 'complete') THEN 'associations'
            WHEN bool_or(is_bad) THEN 'bad_time'
            WHEN count(id) < n_listed THEN 'no_id'
            ELSE 'ok' END AS verdict,
       verdict IN ('ok', 'no_id') AND n_kept = n_kept_ids AS is_sound
FROM read_pages p
LEFT JOIN sync_watermarks USING (tenant_id, resource)
LEFT JOIN linked_records USING (tenant_id, scan_id, resource, page_no)
GROUP BY tenant_id, scan_id, resource, page_no, p.extracted_at, p.batch_id,
         request_cursor, next_cursor, n_listed, watermark_at;

-- A page loads if it is sound and all pages before it are there, sound and lead on.
CREATE VIEW loaded_pages AS
SELECT * FROM judged_pages
WHERE is_sound
QUALIFY page_no = count(next_cursor) OVER (PARTITION BY tenant_id, scan_id, resource ORDER BY page_no
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING);

CREATE VIEW resumed_pages AS
SELECT p.*, status
FROM judged_pages p JOIN run_progress USING (tenant_id, scan_id, resource)
WHERE is_sound AND NOT done AND page_no >= next_page_no
QUALIFY page_no - next_page_no = count(next_cursor) OVER (PARTITION BY tenant_id, scan_id, resource ORDER BY page_no
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING);

CREATE VIEW loaded_rows AS
SELECT * EXCLUDE (page_no, pos, is_kept)
FROM shaped_records SEMI JOIN loaded_pages USING (tenant_id, scan_id, resource, page_no)
WHERE is_kept;

CREATE VIEW merged_history AS
SELECT * FROM record_history ANTI JOIN loaded_rows USING (batch_id)
UNION ALL BY NAME
SELECT * FROM loaded_rows;

-- The deal report over any history

CREATE MACRO report_of(history) AS TABLE
WITH live AS (
    SELECT * FROM query_table(history)
    QUALIFY row_number() OVER (PARTITION BY tenant_id, resource, id
                               ORDER BY updated_at DESC, extracted_at DESC, batch_id DESC, payload DESC) = 1
            AND NOT archived
), entries AS (
    SELECT *, coalesce(properties ->> 'pipeline', '') AS pipeline_id,
           unnest(CASE WHEN len(company_ids) = 0 THEN [''] ELSE company_ids END) AS company_id
    FROM live WHERE resource = 'deals'
)
SELECT d.tenant_id, d.id AS deal_id,
       coalesce(d.properties ->> 'dealname', '') AS deal_name,
       as_number(d.properties ->> 'amount') AS amount,
       coalesce(d.properties ->> 'dealstage', '') AS deal_stage,
       d.pipeline_id,
       coalesce(p.properties ->> 'label', '') AS pipeline_name,
       d.company_id,
       coalesce(c.properties ->> 'name', '') AS company_name,
       coalesce(c.properties ->> 'domain', '') AS company_domain
FROM entries d
LEFT JOIN live p ON p.resource = 'pipelines' AND p.tenant_id = d.tenant_id AND p.id = d.pipeline_id
LEFT JOIN live c ON c.resource = 'companies' AND c.tenant_id = d.tenant_id AND c.id = d.company_id;

CREATE VIEW history_at_snapshot AS
SELECT * FROM record_history WHERE extracted_at < TIMESTAMPTZ '2025-11-01 00:00:00+00';

-- Listed changes that were never stored and that lie behind their feed's watermark.
CREATE VIEW missed_changes AS
WITH listed AS (
    SELECT tenant_id, resource, id, max(source_time) AS source_time
    FROM good_records r
    GROUP BY ALL
    HAVING count(r.source_time) = count(*)
), held AS (
    SELECT tenant_id, resource, id, max(updated_at) AS stored_at FROM record_history GROUP BY ALL
)
SELECT * FROM listed LEFT JOIN held USING (tenant_id, resource, id) JOIN sync_watermarks USING (tenant_id, resource)
WHERE source_time < watermark_at AND (stored_at IS NULL OR stored_at < source_time);
