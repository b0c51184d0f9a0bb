-- Demographic and disease points of each payment year.
-- uses: patient_risk_scores
SELECT payment_year, sum(demographic_weight)::DECIMAL(28, 3) AS demographic_total,
    sum(disease_weight)::DECIMAL(28, 3) AS disease_total, sum(raw_raf_score)::DECIMAL(28, 3) AS score_total,
    avg(demographic_weight) AS avg_demographic_weight, avg(disease_weight) AS avg_disease_weight,
    disease_total::DOUBLE / nullif(score_total, 0)::DOUBLE AS disease_share
FROM patient_risk_scores
GROUP BY payment_year
