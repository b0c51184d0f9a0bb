-- Stays and readmissions of each patient-year.
-- uses: readmission_flags
SELECT patient_id_hash, claim_year, count(*) AS stay_count, sum(is_readmit)::BIGINT AS readmission_count,
    (readmission_count > 0)::INTEGER AS readmitted_30d
FROM readmission_flags
GROUP BY patient_id_hash, claim_year
