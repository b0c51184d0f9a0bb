-- Rows and patients of the six scoring tables, by year and in all.
-- uses: stage_claims stage_beneficiaries patient_demographics patient_conditions patient_risk_scores
WITH stored (relation_name, year, patient_id_hash) AS (
    SELECT 'stage_claims', claim_year, patient_id_hash FROM stage_claims
    UNION ALL SELECT 'stage_beneficiaries', file_year, patient_id_hash FROM stage_beneficiaries
    UNION ALL SELECT 'patient_demographics', payment_year, patient_id_hash FROM patient_demographics
    UNION ALL SELECT DISTINCT 'condition_flags', claim_year, patient_id_hash FROM patient_conditions
    UNION ALL SELECT DISTINCT 'condition_flags_suppressed', claim_year, patient_id_hash FROM patient_conditions
    UNION ALL SELECT 'patient_risk_scores', payment_year, patient_id_hash FROM patient_risk_scores
),
names (relation_name) AS (
    VALUES ('stage_claims'), ('stage_beneficiaries'), ('patient_demographics'), ('condition_flags'),
        ('condition_flags_suppressed'), ('patient_risk_scores')
)
SELECT relation_name, year::VARCHAR AS year_label, count(*) AS row_count,
    count(DISTINCT patient_id_hash) AS patient_count
FROM stored GROUP BY ALL
UNION ALL
SELECT relation_name, 'all', count(year), count(DISTINCT patient_id_hash)
FROM names LEFT JOIN stored USING (relation_name) GROUP BY relation_name
