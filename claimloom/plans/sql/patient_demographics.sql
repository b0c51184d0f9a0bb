-- Age, sex, model and demographic factor of each person and year.
-- uses: stage_beneficiaries
WITH people AS (
    SELECT DISTINCT patient_id_hash, file_year AS payment_year, (file_year - year(bene_birth_dt))::INTEGER AS age,
        if(bene_sex_ident_cd = '2', 'F', 'M') AS sex_code,
        if(bene_smi_cvrage_tot_mons < 12, 'New_Enrollee', 'Community') AS model_type
    FROM stage_beneficiaries
),
-- The first and last age of each demographic cell below the oldest.
cells (youngest, oldest) AS (
    VALUES (0, 34), (35, 44), (45, 54), (55, 59), (60, 64), (65, 69), (70, 74), (75, 79), (80, 84), (85, 89), (90, 94)
)
SELECT people.*, sex_code || coalesce(youngest || '_' || oldest, '95_GT') AS base_demographic_variable_code
FROM people LEFT JOIN cells ON age BETWEEN youngest AND oldest
