-- The area under the ROC curve from mid-ranks, per year and over all years.
-- uses: readmission_training_set
WITH labelled AS (
    SELECT payment_year::VARCHAR AS year_label, raw_raf_score, readmitted_30d FROM readmission_training_set
    UNION ALL SELECT 'all', raw_raf_score, readmitted_30d FROM readmission_training_set
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY year_label ORDER BY raw_raf_score)
        + (count(*) OVER (PARTITION BY year_label, raw_raf_score) - 1) / 2 AS mid_rank
    FROM labelled
)
SELECT year_label, count(*) FILTER (readmitted_30d = 1) AS positives, count(*) FILTER (readmitted_30d = 0) AS negatives,
    (sum(mid_rank * readmitted_30d) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM ranked FULL JOIN (SELECT 'all' AS year_label) USING (year_label)
GROUP BY year_label
