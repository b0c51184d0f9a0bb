-- Enrollment rows, masked and typed.
SELECT sha256(desynpuf_id || 'demo-salt-2026') AS patient_id_hash, file_year,
    CASE WHEN regexp_full_match(bene_birth_dt, '[0-9]{8}') AND bene_birth_dt >= '0001'
        THEN try_strptime(bene_birth_dt, '%Y%m%d')::DATE END AS bene_birth_dt,
    bene_sex_ident_cd,
    CASE WHEN regexp_full_match(bene_smi_cvrage_tot_mons, ' *[+-]?[0-9]+ *')
        THEN try_cast(bene_smi_cvrage_tot_mons AS INTEGER) END AS bene_smi_cvrage_tot_mons
FROM beneficiary_summary
