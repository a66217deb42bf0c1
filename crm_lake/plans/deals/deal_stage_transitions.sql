WITH stays AS (
    SELECT tenant_id, id, updated_at, coalesce(properties ->> 'dealstage', '') AS stage
    FROM version_rows
    WHERE resource = 'deals'
    QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY tenant_id, id ORDER BY updated_at)
), moves AS (
    SELECT tenant_id, id, stage AS from_stage, lead(stage) OVER deal AS to_stage,
           (epoch_ms(lead(updated_at) OVER deal) - epoch_ms(updated_at)) / 86400000 AS days
    FROM stays
    WINDOW deal AS (PARTITION BY tenant_id, id ORDER BY updated_at)
)
SELECT tenant_id, from_stage, to_stage, count(*) AS n_moves, count(DISTINCT id) AS n_deals,
       avg(days) AS mean_days, median(days) AS median_days,
       count(*) / sum(count(*)) OVER (PARTITION BY tenant_id, from_stage) AS move_share
FROM moves
WHERE to_stage IS NOT NULL
GROUP BY tenant_id, from_stage, to_stage
