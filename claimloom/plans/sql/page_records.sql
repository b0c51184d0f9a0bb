-- Each readable record as JSON, with its place in its page.
-- uses: page_pieces
SELECT page_id, pull_id, line_no, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
FROM page_pieces
