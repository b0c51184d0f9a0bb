-- One row per claim and filled diagnosis slot.
-- uses: claims_bronze_to_silver
WITH slots AS (
    SELECT patient_id_hash, claim_id, claim_year, unnest(range(1, 11))::INTEGER AS slot,
        unnest(list_value(*COLUMNS('^icd9_dgns_'))) AS icd9_code
    FROM claims_bronze_to_silver
)
SELECT slots.*, cc_category
FROM slots LEFT JOIN icd9_crosswalk USING (icd9_code)
WHERE icd9_code IS NOT NULL
