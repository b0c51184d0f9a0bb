-- The complete lines of accepted enrollment files.
-- uses: enrollment_lines beneficiary_file_audit
SELECT file_id, file_year,
    nullif(fields[1], '') AS desynpuf_id,
    nullif(fields[2], '') AS bene_birth_dt,
    nullif(fields[3], '') AS bene_death_dt,
    nullif(fields[4], '') AS bene_sex_ident_cd,
    nullif(fields[5], '') AS bene_race_cd,
    nullif(fields[6], '') AS bene_esrd_ind,
    nullif(fields[7], '') AS sp_state_code,
    nullif(fields[8], '') AS bene_county_cd,
    nullif(fields[9], '') AS bene_hi_cvrage_tot_mons,
    nullif(fields[10], '') AS bene_smi_cvrage_tot_mons,
    nullif(fields[11], '') AS bene_hmo_cvrage_tot_mons,
    nullif(fields[12], '') AS plan_cvrg_mos_num,
    nullif(fields[13], '') AS sp_alzhdmta,
    nullif(fields[14], '') AS sp_chf,
    nullif(fields[15], '') AS sp_chrnkidn,
    nullif(fields[16], '') AS sp_cncr,
    nullif(fields[17], '') AS sp_copd,
    nullif(fields[18], '') AS sp_depressn,
    nullif(fields[19], '') AS sp_diabetes,
    nullif(fields[20], '') AS sp_ischmcht,
    nullif(fields[21], '') AS sp_osteoprs,
    nullif(fields[22], '') AS sp_ra_oa,
    nullif(fields[23], '') AS sp_strketia,
    nullif(fields[24], '') AS medreimb_ip,
    nullif(fields[25], '') AS benres_ip,
    nullif(fields[26], '') AS pppymt_ip,
    nullif(fields[27], '') AS medreimb_op,
    nullif(fields[28], '') AS benres_op,
    nullif(fields[29], '') AS pppymt_op,
    nullif(fields[30], '') AS medreimb_car,
    nullif(fields[31], '') AS benres_car,
    nullif(fields[32], '') AS pppymt_car
FROM enrollment_lines JOIN beneficiary_file_audit USING (file_id)
WHERE is_accepted AND line_no > 1 AND len(fields) = 32
