-- The third page of 100 of the rows changed since 2025 began.
-- uses: stamped_claims
SELECT row_number() OVER (ORDER BY feed_seq) AS row_position, count(*) OVER () AS total_records,
    ceil(count(*) OVER () / 100)::BIGINT AS total_pages, * EXCLUDE (stamp)
FROM stamped_claims
WHERE stamp > TIMESTAMP '2025-01-01'
QUALIFY row_position BETWEEN 201 AND 300
