-- The demographic factor and the active disease factors of each scored patient-year.
-- uses: scored_conditions patient_demographics
SELECT patient_id_hash, payment_year, base_demographic_variable_code AS variable_code, 'demographic' AS factor_kind
FROM patient_demographics WHERE model_type = 'Community'
UNION ALL
SELECT patient_id_hash, payment_year, 'HCC' || cc_category, 'disease'
FROM scored_conditions WHERE suppressed_by IS NULL
