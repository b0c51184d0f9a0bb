-- The text columns of the exported Silver claims that mention a known raw id.
-- uses: export_records exported_claims export_to_silver_run
WITH known AS (
    SELECT upper(trim(desynpuf_id, ' ')) AS id
    FROM (SELECT desynpuf_id FROM beneficiary_summary UNION SELECT desynpuf_id FROM exported_claims)
    WHERE regexp_full_match(trim(desynpuf_id, ' '), '[0-9A-Fa-f]{16}')
),
texts AS (
    SELECT patient_id_hash, claim_id, upper(trim(fields['DESYNPUF_ID'], ' ')) AS own_id,
        unnest(map_keys(fields)) AS field, unnest(map_values(fields)) AS text
    FROM export_to_silver_run JOIN export_records USING (updated_at)
),
words AS (
    SELECT *, upper(unnest(regexp_extract_all(text, '[A-Za-z0-9]+'))) AS word
    FROM texts
    WHERE field NOT IN ('DESYNPUF_ID', 'CLM_FROM_DT', 'CLM_THRU_DT', 'CLM_PMT_AMT', 'NCH_PRMRY_PYR_CLM_PD_AMT')
)
SELECT patient_id_hash, claim_id,
    CASE field WHEN 'CLM_ID' THEN 'claim_id' WHEN 'CLM_UTLZN_DAY_CNT' THEN 'utilization_days' ELSE lower(field) END
        AS column_name,
    count(*) AS mention_count, count(DISTINCT word) AS distinct_ids, bool_or(word = own_id) AS names_own_patient
FROM words
WHERE word IN (SELECT id FROM known)
GROUP BY ALL
