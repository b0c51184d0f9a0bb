-- The factors in use that have no Community weight.
-- uses: score_factors community_weights
SELECT payment_year, variable_code, factor_kind, count(*) AS patient_count
FROM score_factors
WHERE variable_code NOT IN (SELECT variable_code FROM community_weights)
GROUP BY ALL
