-- Each score beside the one from the history alone.
-- uses: patient_risk_scores history_silver community_weights
WITH shown AS (
    SELECT DISTINCT patient_id_hash, claim_year AS payment_year, cc_category
    FROM (SELECT *, unnest(list_value(*COLUMNS('^icd9_dgns_'))) AS icd9_code FROM history_silver)
    JOIN icd9_crosswalk USING (icd9_code)
    WHERE cc_category BETWEEN 1 AND 177 AND claim_year <> 1900
),
active AS (
    SELECT * FROM shown
    EXCEPT
    SELECT patient_id_hash, payment_year, excluded_hcc FROM shown JOIN hcc_hierarchy ON parent_hcc = cc_category
),
burden AS (
    SELECT patient_id_hash, payment_year, sum(weight) AS points
    FROM active JOIN community_weights ON variable_code = 'HCC' || cc_category
    GROUP BY ALL
)
SELECT patient_risk_scores.*, (demographic_weight + coalesce(points, 0))::DECIMAL(18, 3) AS previous_raf_score,
    (raw_raf_score - previous_raf_score)::DECIMAL(18, 3) AS score_change
FROM patient_risk_scores LEFT JOIN burden USING (patient_id_hash, payment_year)
