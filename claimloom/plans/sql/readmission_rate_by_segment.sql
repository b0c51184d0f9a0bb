-- Readmission rates per year, tier, age band and sex.
-- uses: banded_training_set tiered_scores
SELECT payment_year, risk_tier, age_band, sex_code, count(*) AS patient_count,
    sum(readmitted_30d)::BIGINT AS readmitted_count, avg(readmitted_30d) AS readmission_rate
FROM banded_training_set JOIN tiered_scores USING (patient_id_hash, payment_year)
GROUP BY ALL
