-- The conditions of scored patient-years, active or not, with their weight.
-- uses: patient_conditions patient_demographics community_weights
SELECT person.patient_id_hash, payment_year, cc_category, suppressed_by, coalesce(weight, 0) AS weight
FROM patient_demographics person
JOIN patient_conditions shown ON shown.patient_id_hash = person.patient_id_hash AND claim_year = payment_year
LEFT JOIN community_weights ON variable_code = 'HCC' || cc_category
WHERE model_type = 'Community' AND claim_year <> 1900
