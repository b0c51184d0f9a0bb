-- Every readable record of every page.
-- uses: page_claims
SELECT * EXCLUDE (line_no, record_no) FROM page_claims
