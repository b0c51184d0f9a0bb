-- Each score with its year's claims and label.
-- uses: patient_risk_scores claims_bronze_to_silver readmission_labels
SELECT score.*,
    (SELECT count(*) FROM claims_bronze_to_silver claim
     WHERE claim.patient_id_hash = score.patient_id_hash AND claim.claim_year = payment_year) AS claim_count,
    readmitted_30d
FROM patient_risk_scores score
LEFT JOIN readmission_labels outcome ON outcome.patient_id_hash = score.patient_id_hash AND claim_year = payment_year
