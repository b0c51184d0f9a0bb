-- Silver as built from the rows that aren't stamped after the mark.
-- uses: claim_versions stamped_claims
SELECT * FROM claim_versions
WHERE feed_seq NOT IN (SELECT feed_seq FROM stamped_claims WHERE stamp > TIMESTAMP '2026-01-01')
QUALIFY row_number() OVER (PARTITION BY patient_id_hash, claim_id
    ORDER BY claim_start_date NULLS LAST, feed_seq DESC) = 1
