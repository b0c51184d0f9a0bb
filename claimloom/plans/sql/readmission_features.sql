-- The eleven features of each labelled patient-year.
-- uses: banded_training_set
SELECT patient_id_hash, payment_year, demographic_weight::DOUBLE AS demographic_weight,
    disease_weight::DOUBLE AS disease_weight, raw_raf_score::DOUBLE AS raw_raf_score,
    (age_band = '0_64')::INTEGER AS age_band_0_64,
    (age_band = '65_69')::INTEGER AS age_band_65_69,
    (age_band = '70_74')::INTEGER AS age_band_70_74,
    (age_band = '75_79')::INTEGER AS age_band_75_79,
    (age_band = '80_84')::INTEGER AS age_band_80_84,
    (age_band = '85_plus')::INTEGER AS age_band_85_plus,
    (sex_code = 'F')::INTEGER AS sex_code_f, (sex_code = 'M')::INTEGER AS sex_code_m, readmitted_30d
FROM banded_training_set
