-- Codes without a category, and the first repair that is a known code.
-- uses: diagnoses_long
WITH codes AS (
    SELECT icd9_code, count(*) AS use_count, count(DISTINCT (patient_id_hash, claim_id)) AS claim_count,
        count(DISTINCT patient_id_hash) AS patient_count, regexp_replace(icd9_code, '[^A-Z0-9]', '', 'g') AS bare
    FROM diagnoses_long WHERE cc_category IS NULL AND icd9_code <> ''
    GROUP BY icd9_code
)
SELECT codes.* EXCLUDE (bare), coalesce(same.icd9_code, one.icd9_code, two.icd9_code) AS suggested_code,
    coalesce(same.cc_category, one.cc_category, two.cc_category) AS suggested_category
FROM codes
LEFT JOIN icd9_crosswalk same ON same.icd9_code = bare
LEFT JOIN icd9_crosswalk one ON one.icd9_code = '0' || bare
LEFT JOIN icd9_crosswalk two ON two.icd9_code = '00' || bare
