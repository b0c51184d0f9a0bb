-- Each score beside the one from Institutional weights.
-- uses: patient_risk_scores score_factors
SELECT patient_id_hash, payment_year, raw_raf_score AS community_score,
    coalesce(sum(weight) FILTER (factor_kind = 'demographic'), 0)::DECIMAL(18, 3) AS other_demographic_weight,
    coalesce(sum(weight) FILTER (factor_kind = 'disease'), 0)::DECIMAL(18, 3) AS other_disease_weight,
    coalesce(sum(weight), 0)::DECIMAL(18, 3) AS other_score,
    (other_score - raw_raf_score)::DECIMAL(18, 3) AS score_difference
FROM patient_risk_scores JOIN score_factors USING (patient_id_hash, payment_year)
LEFT JOIN (SELECT * FROM hcc_weights WHERE model_type = 'Institutional') USING (variable_code)
GROUP BY patient_id_hash, payment_year, raw_raf_score
