-- The winning version of each claim.
-- uses: claim_versions
SELECT * FROM claim_versions
QUALIFY row_number() OVER (PARTITION BY patient_id_hash, claim_id
    ORDER BY claim_start_date NULLS LAST, feed_seq DESC) = 1
