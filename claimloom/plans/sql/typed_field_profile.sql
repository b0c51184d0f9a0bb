-- Null, empty, readable and unreadable values of each date and number field.
WITH fields (table_name, column_name, kind) AS (
    VALUES ('inpatient_claims', 'clm_from_dt', 'date'),
        ('inpatient_claims', 'clm_thru_dt', 'date'),
        ('inpatient_claims', 'clm_pmt_amt', 'decimal'),
        ('inpatient_claims', 'nch_prmry_pyr_clm_pd_amt', 'decimal'),
        ('inpatient_claims', 'clm_utlzn_day_cnt', 'decimal'),
        ('beneficiary_summary', 'bene_birth_dt', 'date'),
        ('beneficiary_summary', 'bene_smi_cvrage_tot_mons', 'integer')
),
texts AS (
    SELECT column_name, text FROM inpatient_claims
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (feed_seq))))
    UNION ALL
    SELECT column_name, text FROM beneficiary_summary
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (file_year))))
),
judged AS (
    SELECT column_name, text, CASE kind
        WHEN 'date' THEN CASE WHEN regexp_full_match(text, '[0-9]{8}') AND text >= '0001'
                THEN try_strptime(text, '%Y%m%d')::DATE END IS NOT NULL
        WHEN 'decimal' THEN CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(trim(text) AS DECIMAL(18, 2)) END IS NOT NULL
        ELSE CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *')
                THEN try_cast(text AS INTEGER) END IS NOT NULL
    END AS is_readable
    FROM fields JOIN texts USING (column_name)
)
SELECT table_name, column_name,
    count(is_readable) FILTER (text IS NULL) AS null_count,
    count(*) FILTER (text = '') AS empty_count,
    count(*) FILTER (is_readable) AS readable_count,
    count(*) FILTER (text <> '' AND NOT is_readable) AS unreadable_count
FROM fields LEFT JOIN judged USING (column_name)
GROUP BY ALL
