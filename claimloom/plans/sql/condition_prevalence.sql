-- Diagnosed and active patients of each category and year.
-- uses: scored_conditions patient_risk_scores
SELECT payment_year, cc_category, count(*) AS diagnosed_patients,
    count(*) FILTER (suppressed_by IS NULL) AS active_patients,
    active_patients / population AS prevalence, (active_patients * weight)::DECIMAL(28, 3) AS weight_total
FROM scored_conditions
JOIN (SELECT payment_year, count(*) AS population FROM patient_risk_scores GROUP BY ALL) USING (payment_year)
GROUP BY payment_year, cc_category, population, weight
