-- Each year's scores against those from primary diagnoses alone.
-- uses: patient_risk_scores diagnoses_long community_weights
WITH shown AS (
    SELECT DISTINCT patient_id_hash, claim_year AS payment_year, cc_category
    FROM diagnoses_long
    WHERE slot = 1 AND cc_category BETWEEN 1 AND 177 AND claim_year <> 1900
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
SELECT payment_year, count(*) AS patient_count, sum(raw_raf_score)::DECIMAL(28, 3) AS full_total,
    sum(demographic_weight + coalesce(points, 0))::DECIMAL(28, 3) AS primary_only_total,
    count(*) FILTER (coalesce(points, 0) < disease_weight) AS lower_count,
    count(*) FILTER (coalesce(points, 0) > disease_weight) AS higher_count,
    (full_total - primary_only_total)::DOUBLE / nullif(full_total, 0)::DOUBLE AS missed_share
FROM patient_risk_scores LEFT JOIN burden USING (patient_id_hash, payment_year)
GROUP BY payment_year
