-- Last year's active conditions for which this year shows neither them nor a parent.
-- uses: patient_conditions patient_risk_scores community_weights
SELECT score.patient_id_hash, payment_year, cc_category, claim_count AS prior_claim_count,
    coalesce(weight, 0)::DECIMAL(18, 3) AS weight_at_stake
FROM patient_risk_scores score
JOIN patient_conditions earlier ON earlier.patient_id_hash = score.patient_id_hash
    AND earlier.claim_year = payment_year - 1
LEFT JOIN community_weights ON variable_code = 'HCC' || cc_category
WHERE suppressed_by IS NULL AND earlier.claim_year <> 1900 AND NOT EXISTS (
    SELECT 1
    FROM patient_conditions later LEFT JOIN hcc_hierarchy ON parent_hcc = later.cc_category
    WHERE later.patient_id_hash = score.patient_id_hash AND later.claim_year = payment_year AND later.claim_year <> 1900
        AND earlier.cc_category IN (later.cc_category, excluded_hcc)
)
