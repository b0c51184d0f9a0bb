-- Used, mapped and rescued codes per claim year and slot.
-- uses: diagnoses_long claims_bronze_to_silver
SELECT claim_year, slot, count(*) AS code_count, count(DISTINCT icd9_code) AS distinct_codes,
    count(cc_category) AS mapped_count, count(cc_category) FILTER (raw_codes[slot] <> icd9_code) AS rescued_count,
    mapped_count / code_count AS mapped_share
FROM diagnoses_long
JOIN claims_bronze_to_silver USING (patient_id_hash, claim_id, claim_year)
JOIN (SELECT DISTINCT feed_seq, list_value(*COLUMNS('^icd9_dgns_')) AS raw_codes FROM inpatient_claims) USING (feed_seq)
WHERE icd9_code <> ''
GROUP BY claim_year, slot
