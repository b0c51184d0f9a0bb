-- Pairs of active categories in a patient-year, with their lift.
-- uses: patient_conditions
WITH active AS (
    SELECT *, count(*) OVER (PARTITION BY cc_category) AS units
    FROM patient_conditions WHERE suppressed_by IS NULL AND claim_year <> 1900
)
SELECT a.cc_category AS category_a, b.cc_category AS category_b, count(*) AS pair_count, a.units AS count_a,
    b.units AS count_b,
    pair_count * (SELECT count(DISTINCT (patient_id_hash, claim_year)) FROM active) / (a.units * b.units) AS lift
FROM active a JOIN active b USING (patient_id_hash, claim_year)
WHERE a.cc_category < b.cc_category
GROUP BY a.cc_category, b.cc_category, a.units, b.units
