-- Unbroken runs of readmissions with the admission that began them.
-- uses: readmission_flags claims_bronze_to_silver
WITH stays AS (
    SELECT flag.*, claim_payment_amount, row_number() OVER stays AS place, sum(1 - is_readmit) OVER stays AS run
    FROM readmission_flags flag JOIN claims_bronze_to_silver
        USING (patient_id_hash, claim_id, claim_start_date, claim_end_date)
    WINDOW stays AS (PARTITION BY patient_id_hash ORDER BY claim_start_date, claim_end_date, claim_id)
)
SELECT patient_id_hash, arg_min(claim_id, place) AS index_claim_id,
    arg_min(claim_start_date, place) AS chain_start_date,
    arg_max(claim_end_date, place) AS chain_end_date, count(*) - 1 AS readmission_count,
    coalesce(sum(claim_payment_amount), 0)::DECIMAL(28, 2) AS total_payment
FROM stays
GROUP BY patient_id_hash, run
HAVING count(*) > 1
