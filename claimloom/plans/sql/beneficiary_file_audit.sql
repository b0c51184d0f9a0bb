-- Name, header and line checks of each enrollment file.
-- uses: enrollment_lines
WITH files AS (
    SELECT file_id, try_cast(regexp_extract(file_name, '^([0-9]{4})_', 1) AS INTEGER) AS file_year,
        coalesce(list_transform(fields, lambda name: lower(name)), []) AS header
    FROM beneficiary_files LEFT JOIN (SELECT * FROM enrollment_lines WHERE line_no = 1) USING (file_id)
)
SELECT file_id, file_year, len(header)::INTEGER AS header_fields,
    coalesce(array_to_string(list_filter(
        ['bene_birth_dt', 'bene_sex_ident_cd', 'bene_smi_cvrage_tot_mons', 'desynpuf_id'],
        lambda name: NOT list_contains(header, name)
    ), ','), '') AS missing_columns,
    count(fields) AS data_lines,
    count(*) FILTER (len(fields) <> len(header)) AS bad_lines,
    file_year IS NOT NULL AND header = [
        'desynpuf_id', 'bene_birth_dt', 'bene_death_dt', 'bene_sex_ident_cd', 'bene_race_cd', 'bene_esrd_ind',
        'sp_state_code', 'bene_county_cd', 'bene_hi_cvrage_tot_mons', 'bene_smi_cvrage_tot_mons',
        'bene_hmo_cvrage_tot_mons', 'plan_cvrg_mos_num', 'sp_alzhdmta', 'sp_chf', 'sp_chrnkidn', 'sp_cncr',
        'sp_copd', 'sp_depressn', 'sp_diabetes', 'sp_ischmcht', 'sp_osteoprs', 'sp_ra_oa', 'sp_strketia',
        'medreimb_ip', 'benres_ip', 'pppymt_ip', 'medreimb_op', 'benres_op', 'pppymt_op', 'medreimb_car',
        'benres_car', 'pppymt_car'
    ] AS is_accepted
FROM files LEFT JOIN (SELECT * FROM enrollment_lines WHERE line_no > 1) USING (file_id)
GROUP BY file_id, file_year, header
