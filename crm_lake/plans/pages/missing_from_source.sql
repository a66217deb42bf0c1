WITH complete AS (
    SELECT tenant_id, scan_id, resource, first(extracted_at ORDER BY page_no) AS listed_at
    FROM read_pages
    GROUP BY ALL
    HAVING count(*) = max(page_no) + 1 AND count(n_listed) = count(*)
       AND count(next_cursor) = count(*) - 1 AND last(next_cursor ORDER BY page_no) IS NULL
), latest AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (PARTITION BY tenant_id, resource ORDER BY listed_at DESC, scan_id DESC) = 1
), expected AS (
    SELECT tenant_id, resource, id, latest.scan_id, listed_at, updated_at
    FROM live_rows JOIN latest USING (tenant_id, resource)
    WHERE extracted_at < listed_at
)
SELECT * FROM expected ANTI JOIN listed_elements USING (tenant_id, scan_id, resource, id)
