-- The claim fields of each record as text.
-- uses: page_records page_fields
SELECT page_id, pull_id, line_no, record_no,
    max(text) FILTER (name = 'DESYNPUF_ID') AS desynpuf_id,
    max(text) FILTER (name = 'CLM_ID') AS clm_id,
    max(text) FILTER (name = 'CLM_FROM_DT') AS clm_from_dt,
    max(text) FILTER (name = 'CLM_THRU_DT') AS clm_thru_dt,
    max(text) FILTER (name = 'PRVDR_NUM') AS prvdr_num,
    max(text) FILTER (name = 'CLM_PMT_AMT') AS clm_pmt_amt,
    max(text) FILTER (name = 'NCH_PRMRY_PYR_CLM_PD_AMT') AS nch_prmry_pyr_clm_pd_amt,
    max(text) FILTER (name = 'CLM_UTLZN_DAY_CNT') AS clm_utlzn_day_cnt,
    max(text) FILTER (name = 'CLM_DRG_CD') AS clm_drg_cd,
    max(text) FILTER (name = 'ICD9_DGNS_CD_1') AS icd9_dgns_cd_1,
    max(text) FILTER (name = 'ICD9_DGNS_CD_2') AS icd9_dgns_cd_2,
    max(text) FILTER (name = 'ICD9_DGNS_CD_3') AS icd9_dgns_cd_3,
    max(text) FILTER (name = 'ICD9_DGNS_CD_4') AS icd9_dgns_cd_4,
    max(text) FILTER (name = 'ICD9_DGNS_CD_5') AS icd9_dgns_cd_5,
    max(text) FILTER (name = 'ICD9_DGNS_CD_6') AS icd9_dgns_cd_6,
    max(text) FILTER (name = 'ICD9_DGNS_CD_7') AS icd9_dgns_cd_7,
    max(text) FILTER (name = 'ICD9_DGNS_CD_8') AS icd9_dgns_cd_8,
    max(text) FILTER (name = 'ICD9_DGNS_CD_9') AS icd9_dgns_cd_9,
    max(text) FILTER (name = 'ICD9_DGNS_CD_10') AS icd9_dgns_cd_10,
    max(text) FILTER (name = 'ICD9_PRCDR_CD_1') AS icd9_prcdr_cd_1,
    max(text) FILTER (name = 'ICD9_PRCDR_CD_2') AS icd9_prcdr_cd_2,
    max(text) FILTER (name = 'ICD9_PRCDR_CD_3') AS icd9_prcdr_cd_3,
    max(text) FILTER (name = 'ICD9_PRCDR_CD_4') AS icd9_prcdr_cd_4,
    max(text) FILTER (name = 'ICD9_PRCDR_CD_5') AS icd9_prcdr_cd_5,
    max(text) FILTER (name = 'ICD9_PRCDR_CD_6') AS icd9_prcdr_cd_6,
    max(text) FILTER (name = 'ICD9_PRCDR_CD_7') AS icd9_prcdr_cd_7,
    max(text) FILTER (name = 'ICD9_PRCDR_CD_8') AS icd9_prcdr_cd_8,
    max(text) FILTER (name = 'ICD9_PRCDR_CD_9') AS icd9_prcdr_cd_9,
    max(text) FILTER (name = 'ICD9_PRCDR_CD_10') AS icd9_prcdr_cd_10,
    max(text) FILTER (name = 'CLM_RMRK_TXT') AS clm_rmrk_txt,
    max(text) FILTER (name = 'updated_at') AS updated_at
FROM page_records LEFT JOIN page_fields USING (page_id, line_no, record_no)
GROUP BY ALL
