-- The second load's years, and the first load's rows of all other years.
-- uses: history_silver claims_bronze_to_silver
WITH rerun AS (SELECT *, 2 AS load_no FROM claims_bronze_to_silver WHERE claim_year IN (2025, 2026))
SELECT patient_id_hash, claim_id, claim_year, feed_seq, claim_start_date, claim_payment_amount, load_no
FROM (
    SELECT * FROM rerun
    UNION ALL
    SELECT *, 1 FROM history_silver WHERE claim_year NOT IN (SELECT claim_year FROM rerun)
)
