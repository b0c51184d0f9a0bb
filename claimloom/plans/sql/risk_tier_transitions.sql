-- Moves between tiers over each two consecutive years of the mart.
-- uses: tiered_scores
WITH moves AS (
    SELECT coalesce(a.payment_year, b.payment_year - 1) AS from_year, coalesce(a.risk_tier, 'Unscored') AS from_tier,
        coalesce(b.risk_tier, 'Unscored') AS to_tier, b.raw_raf_score - a.raw_raf_score AS change
    FROM tiered_scores a
    FULL JOIN tiered_scores b ON a.patient_id_hash = b.patient_id_hash AND b.payment_year = a.payment_year + 1
)
SELECT from_year, from_tier, to_tier, count(*) AS patient_count, sum(change)::DECIMAL(28, 3) AS score_change_total
FROM moves
WHERE from_year IN (SELECT payment_year FROM tiered_scores)
    AND from_year + 1 IN (SELECT payment_year FROM tiered_scores)
GROUP BY ALL
