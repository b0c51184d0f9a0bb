-- The codes with at least half a percent of all uses.
-- uses: diagnoses_long
SELECT icd9_code, (sum(count(*)) OVER ())::BIGINT AS total_uses, count(*) AS approx_uses
FROM diagnoses_long
WHERE icd9_code <> ''
GROUP BY icd9_code
QUALIFY approx_uses * 200 >= total_uses
