-- The exported records as feed rows. A field that a file lacks is null.
-- uses: export_records
SELECT file_id, feed_seq, fields['DESYNPUF_ID'] AS desynpuf_id, fields['CLM_ID'] AS clm_id,
    fields['CLM_FROM_DT'] AS clm_from_dt, fields['CLM_THRU_DT'] AS clm_thru_dt, fields['PRVDR_NUM'] AS prvdr_num,
    fields['CLM_PMT_AMT'] AS clm_pmt_amt, fields['NCH_PRMRY_PYR_CLM_PD_AMT'] AS nch_prmry_pyr_clm_pd_amt,
    fields['CLM_UTLZN_DAY_CNT'] AS clm_utlzn_day_cnt, fields['CLM_DRG_CD'] AS clm_drg_cd,
    fields['ICD9_DGNS_CD_1'] AS icd9_dgns_cd_1, fields['ICD9_DGNS_CD_2'] AS icd9_dgns_cd_2,
    fields['ICD9_DGNS_CD_3'] AS icd9_dgns_cd_3, fields['ICD9_DGNS_CD_4'] AS icd9_dgns_cd_4,
    fields['ICD9_DGNS_CD_5'] AS icd9_dgns_cd_5, fields['ICD9_DGNS_CD_6'] AS icd9_dgns_cd_6,
    fields['ICD9_DGNS_CD_7'] AS icd9_dgns_cd_7, fields['ICD9_DGNS_CD_8'] AS icd9_dgns_cd_8,
    fields['ICD9_DGNS_CD_9'] AS icd9_dgns_cd_9, fields['ICD9_DGNS_CD_10'] AS icd9_dgns_cd_10,
    fields['ICD9_PRCDR_CD_1'] AS icd9_prcdr_cd_1, fields['ICD9_PRCDR_CD_2'] AS icd9_prcdr_cd_2,
    fields['ICD9_PRCDR_CD_3'] AS icd9_prcdr_cd_3, fields['ICD9_PRCDR_CD_4'] AS icd9_prcdr_cd_4,
    fields['ICD9_PRCDR_CD_5'] AS icd9_prcdr_cd_5, fields['ICD9_PRCDR_CD_6'] AS icd9_prcdr_cd_6,
    fields['ICD9_PRCDR_CD_7'] AS icd9_prcdr_cd_7, fields['ICD9_PRCDR_CD_8'] AS icd9_prcdr_cd_8,
    fields['ICD9_PRCDR_CD_9'] AS icd9_prcdr_cd_9, fields['ICD9_PRCDR_CD_10'] AS icd9_prcdr_cd_10,
    fields['CLM_RMRK_TXT'] AS clm_rmrk_txt, updated_at, further_fields
FROM export_records
