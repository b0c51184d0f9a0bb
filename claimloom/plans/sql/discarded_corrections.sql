-- The claims whose latest record isn't the one that Silver keeps.
-- uses: claim_versions claims_bronze_to_silver
WITH latest AS (
    SELECT * FROM claim_versions
    QUALIFY row_number() OVER (PARTITION BY patient_id_hash, claim_id ORDER BY feed_seq DESC) = 1
)
SELECT patient_id_hash, claim_id,
    kept.feed_seq AS kept_feed_seq, kept.claim_start_date AS kept_start_date, kept.claim_payment_amount AS kept_payment,
    latest.feed_seq AS latest_feed_seq, latest.claim_start_date AS latest_start_date,
    latest.claim_payment_amount AS latest_payment
FROM claims_bronze_to_silver kept JOIN latest USING (patient_id_hash, claim_id)
WHERE kept.feed_seq <> latest.feed_seq
