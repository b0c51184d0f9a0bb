-- Scores and payments per payment year and score decile.
-- uses: patient_risk_scores claims_bronze_to_silver
WITH ranked AS (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY payment_year ORDER BY raw_raf_score) - 1)
        // count(*) OVER (PARTITION BY payment_year) AS decile
    FROM patient_risk_scores
),
paid AS (
    SELECT patient_id_hash, claim_year AS payment_year, sum(claim_payment_amount) AS payment
    FROM claims_bronze_to_silver GROUP BY ALL
)
SELECT payment_year, decile::INTEGER AS decile, count(*) AS patient_count, min(raw_raf_score) AS min_score,
    max(raw_raf_score) AS max_score, avg(raw_raf_score) AS avg_score,
    coalesce(sum(payment), 0)::DECIMAL(28, 2) AS total_payment, total_payment::DOUBLE / count(*) AS avg_payment
FROM ranked LEFT JOIN paid USING (patient_id_hash, payment_year)
GROUP BY payment_year, decile
