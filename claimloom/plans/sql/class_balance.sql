-- Label counts of the training set, of one fifth of it and of the rest.
-- uses: readmission_training_set
WITH totals AS (
    SELECT count(*) FILTER (readmitted_30d = 1) AS ones, count(*) FILTER (readmitted_30d = 0) AS zeros,
        round(ones / 5)::BIGINT AS test_ones, round(zeros / 5)::BIGINT AS test_zeros
    FROM readmission_training_set
),
splits (split_name, positives, negatives) AS (
    SELECT 'all', ones, zeros FROM totals
    UNION ALL SELECT 'train', ones - test_ones, zeros - test_zeros FROM totals
    UNION ALL SELECT 'test', test_ones, test_zeros FROM totals
)
SELECT split_name, positives + negatives AS row_count, positives, negatives,
    positives / nullif(row_count, 0) AS positive_rate, negatives / greatest(positives, 1) AS positive_weight
FROM splits
