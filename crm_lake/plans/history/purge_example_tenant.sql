WITH counts (table_name, rows_before, rows_removed) AS (
    SELECT 'record_history', count(*), count(*) FILTER (tenant_id = 'org-marrowfen') FROM record_history
    UNION ALL
    SELECT 'api_pages', count(*), count(*) FILTER (tenant_id = 'org-marrowfen') FROM api_pages
    UNION ALL
    SELECT 'association_pages', count(*), count(*) FILTER (tenant_id = 'org-marrowfen') FROM association_pages
    UNION ALL
    SELECT 'scan_runs', count(*), count(*) FILTER (tenant_id = 'org-marrowfen') FROM scan_runs
    UNION ALL
    SELECT 'page_commits', count(*), count(*) FILTER (tenant_id = 'org-marrowfen') FROM page_commits
    UNION ALL
    SELECT 'sync_watermarks', count(*), count(*) FILTER (tenant_id = 'org-marrowfen') FROM sync_watermarks
    UNION ALL
    SELECT 'run_removals', count(*), count(*) FILTER (tenant_id = 'org-marrowfen') FROM run_removals
    UNION ALL
    SELECT 'property_definitions', count(*), count(*) FILTER (tenant_id = 'org-marrowfen') FROM property_definitions
)
SELECT *, rows_before - rows_removed AS rows_after FROM counts
