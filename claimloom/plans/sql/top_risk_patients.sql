-- The 100 highest scores of each payment year.
-- uses: patient_risk_scores patient_demographics patient_conditions claims_bronze_to_silver
WITH leaders AS (
    SELECT *, (row_number() OVER (PARTITION BY payment_year
        ORDER BY raw_raf_score DESC, patient_id_hash))::INTEGER AS risk_rank
    FROM patient_risk_scores JOIN patient_demographics USING (patient_id_hash, payment_year)
    QUALIFY risk_rank <= 100
)
SELECT payment_year, risk_rank, patient_id_hash, raw_raf_score, age, sex_code,
    (SELECT count(*) FROM patient_conditions own
     WHERE own.patient_id_hash = leaders.patient_id_hash AND claim_year = payment_year
         AND suppressed_by IS NULL) AS active_conditions,
    (SELECT count(*) FROM claims_bronze_to_silver own
     WHERE own.patient_id_hash = leaders.patient_id_hash AND claim_year = payment_year) AS claim_count
FROM leaders
