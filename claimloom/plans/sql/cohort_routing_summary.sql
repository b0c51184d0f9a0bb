-- People per model and demographic cell, and those with unknown age, sex or coverage.
-- uses: patient_demographics stage_beneficiaries
SELECT payment_year, model_type, base_demographic_variable_code, count(*) AS patient_count,
    count(*) FILTER (age IS NULL OR age < 0) AS unknown_age_count,
    count(*) FILTER (coalesce(bene_sex_ident_cd, '') NOT IN ('1', '2')) AS unknown_sex_count,
    count(*) FILTER (bene_smi_cvrage_tot_mons IS NULL) AS unknown_coverage_count
FROM patient_demographics
JOIN (SELECT DISTINCT *, file_year AS payment_year FROM stage_beneficiaries) USING (patient_id_hash, payment_year)
GROUP BY ALL
