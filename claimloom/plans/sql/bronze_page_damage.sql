-- The pages, arrays and lines that give no records.
-- uses: page_pieces
SELECT page_id, pull_id, line_no, CASE WHEN is_array THEN 'broken_array' ELSE 'unreadable_line' END AS problem
FROM page_pieces WHERE records IS NULL
UNION ALL
SELECT page_id, pull_id, 1, 'empty_page' FROM bronze_pages WHERE NOT regexp_matches(coalesce(body, ''), '\S')
