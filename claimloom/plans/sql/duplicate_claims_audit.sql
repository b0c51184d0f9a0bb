-- Claims with several rows or an undated one.
-- uses: claim_versions claims_bronze_to_silver
WITH claims AS (
    SELECT patient_id_hash, claim_id, count(*) AS row_count, count(DISTINCT feed_seq) AS record_count,
        count(*) FILTER (claim_start_date IS NULL) AS undated_rows,
            count(DISTINCT claim_payment_amount) AS payment_versions
    FROM claim_versions GROUP BY ALL
)
SELECT claims.*, feed_seq AS kept_feed_seq, claim_year AS kept_claim_year,
    CASE WHEN row_count = 1 THEN 'undated' WHEN undated_rows = 0 THEN 'duplicate' ELSE 'both' END AS finding
FROM claims JOIN claims_bronze_to_silver USING (patient_id_hash, claim_id)
WHERE row_count > 1 OR undated_rows > 0
