-- Scores with demographics and label.
-- uses: patient_risk_scores patient_demographics readmission_labels
SELECT patient_risk_scores.*, age, sex_code, readmitted_30d
FROM patient_risk_scores
JOIN patient_demographics USING (patient_id_hash, payment_year)
JOIN (SELECT *, claim_year AS payment_year FROM readmission_labels) USING (patient_id_hash, payment_year)
