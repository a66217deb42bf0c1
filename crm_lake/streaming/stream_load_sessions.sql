WITH pauses AS (
    SELECT *, epoch_ms(committed_at) - epoch_ms(lag(committed_at) OVER run) AS pause
    FROM (SELECT DISTINCT * FROM page_commits)
    WINDOW run AS (PARTITION BY tenant_id, scan_id ORDER BY committed_at)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 600000) OVER (PARTITION BY tenant_id, scan_id ORDER BY committed_at) AS session
    FROM pauses
)
SELECT tenant_id, scan_id, min(committed_at) AS started_at, max(committed_at) AS ended_at,
       count(*) AS n_pages, sum(n_records)::BIGINT AS n_records
FROM numbered
GROUP BY tenant_id, scan_id, session
