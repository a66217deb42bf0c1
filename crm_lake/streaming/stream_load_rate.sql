SELECT make_timestamptz(epoch_us(date_trunc('hour', utc(committed_at)))) AS window_start, resource,
       count(*) AS n_pages, count(*) FILTER (c.n_records = 0) AS n_empty_pages,
       count(*) FILTER (next_cursor IS NULL) AS n_chains_ended, sum(n_records)::BIGINT AS n_records
FROM (SELECT DISTINCT * FROM page_commits) c
GROUP BY ALL
