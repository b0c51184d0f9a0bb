-- Size, range and soundness of the mart.
-- uses: patient_risk_scores
SELECT count(*) AS row_count, count(DISTINCT patient_id_hash) AS patient_count,
    avg(raw_raf_score) AS avg_raf_score, max(raw_raf_score) AS max_raf_score,
    count(*) FILTER (raw_raf_score < 0) AS negative_scores, count(*) FILTER (disease_weight <> 0) AS rows_with_disease,
    coalesce(sum(disease_weight), 0)::DECIMAL(28, 3) AS disease_total,
    count(*) FILTER (demographic_weight + disease_weight <> raw_raf_score) AS component_mismatches,
    negative_scores = 0 AND component_mismatches = 0 AND rows_with_disease > 0 AS passed
FROM patient_risk_scores
