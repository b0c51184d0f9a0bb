-- The narrow view of Silver.
-- uses: claims_bronze_to_silver
SELECT claim_id, patient_id_hash, claim_year, claim_start_date, claim_end_date, COLUMNS('^icd9_dgns_'),
    claim_payment_amount::VARCHAR::DOUBLE AS claim_payment_amount
FROM claims_bronze_to_silver
