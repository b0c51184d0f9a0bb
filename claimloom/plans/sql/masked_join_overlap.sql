-- Patients and patient-years among claims, among beneficiaries and among both.
-- uses: claims_bronze_to_silver stage_beneficiaries
WITH claimed AS (SELECT DISTINCT patient_id_hash, claim_year AS year FROM claims_bronze_to_silver),
enrolled AS (SELECT DISTINCT patient_id_hash, file_year AS year FROM stage_beneficiaries),
levels (key_level, claim_keys, beneficiary_keys, matched_keys) AS (
    SELECT 'patient', (SELECT count(DISTINCT patient_id_hash) FROM claimed),
        (SELECT count(DISTINCT patient_id_hash) FROM enrolled),
        (SELECT count(DISTINCT patient_id_hash) FROM claimed JOIN enrolled USING (patient_id_hash))
    UNION ALL
    SELECT 'patient_year', (SELECT count(*) FROM claimed), (SELECT count(*) FROM enrolled),
        (SELECT count(*) FROM claimed JOIN enrolled USING (patient_id_hash, year))
)
SELECT *, claim_keys - matched_keys AS claims_only, beneficiary_keys - matched_keys AS beneficiaries_only,
    matched_keys / nullif(claim_keys, 0) AS match_rate
FROM levels
