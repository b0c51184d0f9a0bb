-- The outcome of each score as a cut-off.
-- uses: readmission_training_set
WITH cuts AS (
    SELECT DISTINCT raw_raf_score AS threshold,
        (sum(readmitted_30d) OVER (ORDER BY raw_raf_score DESC))::BIGINT AS true_positives,
        (sum(1 - readmitted_30d) OVER (ORDER BY raw_raf_score DESC))::BIGINT AS false_positives,
        sum(readmitted_30d) OVER () AS positives, sum(1 - readmitted_30d) OVER () AS negatives
    FROM readmission_training_set
)
SELECT threshold, true_positives, false_positives, true_positives / (true_positives + false_positives) AS "precision",
    coalesce(true_positives / nullif(positives, 0), 0) AS recall,
    coalesce(false_positives / nullif(negatives, 0), 0) AS false_positive_rate,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM cuts
