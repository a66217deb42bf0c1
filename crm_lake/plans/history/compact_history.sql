WITH loads AS (
    SELECT *, count(*) AS n_copies FROM record_history GROUP BY ALL
), stretches AS (
    SELECT *,
           row_number() OVER (PARTITION BY tenant_id, resource, id
                              ORDER BY updated_at, extracted_at, batch_id, payload) AS place,
           row_number() OVER (PARTITION BY tenant_id, resource, id, payload
                              ORDER BY updated_at, extracted_at, batch_id) AS place_in_payload
    FROM loads
)
SELECT * EXCLUDE (n_copies, place, place_in_payload),
       (sum(n_copies) OVER stretch)::BIGINT AS n_loads, min(extracted_at) OVER stretch AS first_extracted_at
FROM stretches
WINDOW stretch AS (PARTITION BY tenant_id, resource, id, payload, place - place_in_payload)
QUALIFY place = max(place) OVER stretch
