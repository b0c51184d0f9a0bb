-- Silver claims by claim year.
-- uses: claims_bronze_to_silver
SELECT claim_year, count(*) AS claim_count, count(DISTINCT patient_id_hash) AS patient_count,
    coalesce(sum(claim_payment_amount), 0)::DECIMAL(28, 2) AS total_payment,
    count(*) FILTER (is_payment_adjustment) AS adjustment_count,
    coalesce(sum(claim_payment_amount) FILTER (is_payment_adjustment), 0)::DECIMAL(28, 2) AS adjustment_total,
    avg(length_of_stay_days) AS avg_length_of_stay
FROM claims_bronze_to_silver
GROUP BY ALL
