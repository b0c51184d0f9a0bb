-- Each dated stay with the one before it.
-- uses: claims_bronze_to_silver
SELECT patient_id_hash, claim_id, claim_year, claim_start_date, claim_end_date,
    lag(claim_id) OVER stays AS prev_claim_id, lag(claim_end_date) OVER stays AS prev_end_date,
    (claim_start_date - prev_end_date)::INTEGER AS gap_days, if(gap_days BETWEEN 1 AND 30, 1, 0) AS is_readmit
FROM claims_bronze_to_silver
WHERE length_of_stay_days IS NOT NULL AND claim_year <> 1900
WINDOW stays AS (PARTITION BY patient_id_hash ORDER BY claim_start_date, claim_end_date, claim_id)
