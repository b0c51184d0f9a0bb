-- The mean score of each payment year.
-- uses: patient_risk_scores
SELECT payment_year, count(*) AS patient_count, avg(raw_raf_score) AS avg_raf_score
FROM patient_risk_scores
GROUP BY ALL
