-- The weights of each scored patient-year's factors, summed by kind and in all.
-- uses: score_factors community_weights
SELECT patient_id_hash, payment_year,
    coalesce(sum(weight) FILTER (factor_kind = 'demographic'), 0)::DECIMAL(18, 3) AS demographic_weight,
    coalesce(sum(weight) FILTER (factor_kind = 'disease'), 0)::DECIMAL(18, 3) AS disease_weight,
    coalesce(sum(weight), 0)::DECIMAL(18, 3) AS raw_raf_score
FROM score_factors LEFT JOIN community_weights USING (variable_code)
GROUP BY ALL
