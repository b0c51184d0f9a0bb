-- Each factor of each score, with the first diagnosis behind a disease factor.
-- uses: score_factors community_weights diagnoses_long claims_bronze_to_silver
WITH evidence AS (
    SELECT patient_id_hash, claim_year AS payment_year, 'HCC' || cc_category AS variable_code, claim_id, icd9_code
    FROM diagnoses_long JOIN claims_bronze_to_silver USING (patient_id_hash, claim_id, claim_year)
    QUALIFY row_number() OVER (PARTITION BY patient_id_hash, claim_year, cc_category
        ORDER BY claim_start_date, claim_id, slot) = 1
)
SELECT score_factors.*, coalesce(weight, 0)::DECIMAL(18, 3) AS weight, claim_id AS evidence_claim_id,
    icd9_code AS evidence_code
FROM score_factors
LEFT JOIN community_weights USING (variable_code)
LEFT JOIN evidence USING (patient_id_hash, payment_year, variable_code)
