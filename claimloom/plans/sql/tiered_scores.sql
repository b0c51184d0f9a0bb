-- Each score with its risk tier.
-- uses: patient_risk_scores
SELECT *, CASE WHEN raw_raf_score < 1 THEN 'Low' WHEN raw_raf_score < 2 THEN 'Medium' ELSE 'High' END AS risk_tier
FROM patient_risk_scores
