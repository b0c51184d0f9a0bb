-- The rows stamped after the mark, with the greatest of their stamps.
-- uses: stamped_claims
SELECT * EXCLUDE (stamp), max(updated_at) OVER () AS new_mark
FROM stamped_claims
WHERE stamp > TIMESTAMP '2026-01-01'
