-- The sex and age weight of each new enrollee.
-- uses: patient_demographics
WITH enrollees AS (
    SELECT *, 'NE' || if(age BETWEEN 65 AND 69, sex_code || age, base_demographic_variable_code) AS variable_code
    FROM patient_demographics WHERE model_type = 'New_Enrollee'
)
SELECT patient_id_hash, payment_year, variable_code, coalesce(weight, 0)::DECIMAL(18, 3) AS base_score
FROM enrollees LEFT JOIN hcc_weights USING (model_type, variable_code)
