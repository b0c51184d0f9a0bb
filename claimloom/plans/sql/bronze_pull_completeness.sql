-- What each download announced and what landed.
-- uses: page_records
WITH copies AS (
    SELECT pull_id, page_no, total_records,
        max(total_pages) OVER (PARTITION BY pull_id) AS expected_pages,
        row_number() OVER (PARTITION BY pull_id, page_no ORDER BY landed_at DESC, page_id DESC) = 1 AS is_last,
        (SELECT count(*) FROM page_records WHERE page_records.page_id = bronze_pages.page_id) AS records
    FROM bronze_pages
)
SELECT pull_id, expected_pages, max(total_records) AS expected_records, count(DISTINCT page_no) AS landed_pages,
    count(*) - landed_pages AS repeated_pages,
    greatest(expected_pages, 0)
        - count(DISTINCT page_no) FILTER (page_no BETWEEN 1 AND expected_pages) AS missing_pages,
    (sum(records) FILTER (is_last))::BIGINT AS readable_records,
    missing_pages = 0 AND readable_records = expected_records AS is_complete
FROM copies
GROUP BY pull_id, expected_pages
