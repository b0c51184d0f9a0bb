-- The training set with the model's age band.
-- uses: readmission_training_set
SELECT *, CASE
    WHEN age < 1 THEN 'none' WHEN age <= 65 THEN '0_64' WHEN age <= 70 THEN '65_69' WHEN age <= 75 THEN '70_74'
    WHEN age <= 80 THEN '75_79' WHEN age <= 85 THEN '80_84' WHEN age <= 200 THEN '85_plus' ELSE 'none'
END AS age_band
FROM readmission_training_set
