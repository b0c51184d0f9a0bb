-- Null patient ids in both sources and both staged tables.
-- uses: claims_bronze_to_silver stage_beneficiaries stage_claims
WITH tests (relation_name, column_name, rows_checked, filled) AS (
    SELECT 'beneficiary_summary', 'desynpuf_id', count(*), count(desynpuf_id) FROM beneficiary_summary
    UNION ALL SELECT 'claims_bronze_to_silver', 'patient_id_hash', count(*), count(patient_id_hash)
        FROM claims_bronze_to_silver
    UNION ALL SELECT 'stage_beneficiaries', 'patient_id_hash', count(*), count(patient_id_hash) FROM stage_beneficiaries
    UNION ALL SELECT 'stage_claims', 'patient_id_hash', count(*), count(patient_id_hash) FROM stage_claims
)
SELECT relation_name, column_name, rows_checked, rows_checked - filled AS failures, rows_checked = filled AS passed
FROM tests
