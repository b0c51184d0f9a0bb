-- The claims of 2024 by month.
-- uses: claims_bronze_to_silver
SELECT claim_year, month(claim_start_date)::INTEGER AS claim_month, count(*) AS claim_count,
    coalesce(sum(claim_payment_amount), 0)::DECIMAL(28, 2) AS total_payment,
    coalesce(sum(primary_payer_paid_amount), 0)::DECIMAL(28, 2) AS primary_payer_total,
    coalesce(sum(length_of_stay_days), 0)::BIGINT AS total_stay_days
FROM claims_bronze_to_silver
WHERE claim_year = 2024
GROUP BY ALL
