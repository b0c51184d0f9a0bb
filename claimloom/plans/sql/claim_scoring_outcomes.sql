-- Silver claims by whether their patient-year is scored, or by the reason why not.
-- uses: claims_bronze_to_silver patient_demographics
SELECT claim_year,
    CASE WHEN claim_year = 1900 THEN 'undated'
        WHEN model_type IS NULL THEN 'not_enrolled'
        WHEN model_type = 'New_Enrollee' THEN 'new_enrollee'
        ELSE 'scored'
    END AS outcome,
    count(DISTINCT claim.patient_id_hash) AS patient_count, count(*) AS claim_count,
    coalesce(sum(claim_payment_amount), 0)::DECIMAL(28, 2) AS total_payment
FROM claims_bronze_to_silver claim
LEFT JOIN patient_demographics person ON person.patient_id_hash = claim.patient_id_hash AND payment_year = claim_year
GROUP BY ALL
