-- Both hashes of each stored patient, with the patient's rows in each table.
SELECT sha256(desynpuf_id || 'demo-salt-2026') AS old_hash, sha256(desynpuf_id || 'demo-salt-2027') AS new_hash,
    count(clm_id) AS claim_rows, count(*) - count(clm_id) AS beneficiary_rows
FROM (
    SELECT DISTINCT desynpuf_id, clm_id FROM inpatient_claims WHERE desynpuf_id <> '' AND clm_id <> ''
    UNION ALL
    SELECT desynpuf_id, NULL FROM beneficiary_summary
)
GROUP BY ALL
