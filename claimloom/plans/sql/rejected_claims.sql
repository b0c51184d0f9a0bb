-- The records without a claim id or a patient id.
SELECT feed_seq,
    CASE WHEN coalesce(clm_id, '') = '' AND coalesce(desynpuf_id, '') = '' THEN 'missing_both'
        WHEN coalesce(clm_id, '') = '' THEN 'missing_claim_id' ELSE 'missing_patient_id' END AS reason,
    clm_id AS claim_id, sha256(nullif(desynpuf_id, '') || 'demo-salt-2026') AS patient_id_hash, updated_at,
    count(*) AS copies
FROM inpatient_claims
WHERE coalesce(clm_id, '') = '' OR coalesce(desynpuf_id, '') = ''
GROUP BY ALL
