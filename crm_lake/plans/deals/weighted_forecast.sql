WITH deals AS (
    SELECT d.tenant_id, pipeline_id, money, text_millis(d.properties ->> 'closedate') AS close_millis,
           list_filter(elements(json_extract(p.payload, '$.stages')),
                       lambda entry: (entry ->> '$.id') = stage)[1] ->> '$.metadata.probability' AS stated
    FROM live_deals d
    LEFT JOIN live_rows p ON p.resource = 'pipelines' AND p.tenant_id = d.tenant_id AND p.id = d.pipeline_id
    WHERE is_open
), weighted AS (
    SELECT *, CASE WHEN as_number(stated) BETWEEN 0 AND 1 THEN money::DOUBLE * as_number(stated) END AS expected
    FROM deals
)
SELECT tenant_id, pipeline_id, coalesce(strftime(utc(millis_time(close_millis)), '%Y-%m'), '') AS close_month,
       count(*) AS n_deals, sum(money) AS total_amount,
       count(expected) AS n_weighted, sum(expected) AS weighted_amount
FROM weighted
GROUP BY ALL
