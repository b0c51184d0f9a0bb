-- Pairs joined by a path, and the patient-years in which the milder one survives.
-- uses: patient_conditions
WITH RECURSIVE paths AS (
    SELECT parent_hcc, excluded_hcc, 1 AS steps FROM hcc_hierarchy
    UNION
    SELECT paths.parent_hcc, step.excluded_hcc, steps + 1
    FROM paths JOIN hcc_hierarchy step ON step.parent_hcc = paths.excluded_hcc
    WHERE steps < (SELECT count(*) FROM hcc_hierarchy)
)
SELECT parent_hcc, excluded_hcc, min(steps) AS min_steps, min(steps) = 1 AS is_listed, (
    SELECT count(*)
    FROM patient_conditions severe JOIN patient_conditions mild USING (patient_id_hash, claim_year)
    WHERE severe.cc_category = parent_hcc AND mild.cc_category = excluded_hcc
        AND mild.suppressed_by IS NULL AND claim_year <> 1900
) AS leaking_patient_years
FROM paths
GROUP BY parent_hcc, excluded_hcc
