-- Patients per payment year and tier.
-- uses: tiered_scores
SELECT payment_year, risk_tier, count(*) AS patient_count,
    count(*) / sum(count(*)) OVER (PARTITION BY payment_year) AS share, avg(raw_raf_score) AS avg_raf_score
FROM tiered_scores
GROUP BY payment_year, risk_tier
