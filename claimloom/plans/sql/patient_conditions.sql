-- Each patient-year's categories, their evidence and their lowest parent.
-- uses: diagnoses_long claims_bronze_to_silver
WITH shown AS (
    SELECT patient_id_hash, claim_year, cc_category, count(DISTINCT claim_id) AS claim_count,
        min(claim_start_date) AS first_claim_date
    FROM diagnoses_long JOIN claims_bronze_to_silver USING (patient_id_hash, claim_id, claim_year)
    WHERE cc_category BETWEEN 1 AND 177
    GROUP BY ALL
)
SELECT *, (
    SELECT min(parent_hcc)
    FROM hcc_hierarchy JOIN shown parent ON parent.cc_category = parent_hcc
    WHERE excluded_hcc = child.cc_category
        AND parent.patient_id_hash = child.patient_id_hash AND parent.claim_year = child.claim_year
) AS suppressed_by
FROM shown child
