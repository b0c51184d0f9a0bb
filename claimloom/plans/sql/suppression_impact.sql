-- Patients and points removed by each hierarchy pair.
-- uses: scored_conditions
SELECT payment_year, suppressed_by AS parent_hcc, cc_category AS excluded_hcc, count(*) AS patient_count,
    sum(weight)::DECIMAL(28, 3) AS weight_removed
FROM scored_conditions
WHERE suppressed_by IS NOT NULL
GROUP BY ALL
