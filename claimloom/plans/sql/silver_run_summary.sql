-- The counts of a Silver build.
-- uses: claim_versions claims_bronze_to_silver
SELECT
    (SELECT count(*) FROM inpatient_claims) AS records_read,
    (SELECT count(*) FROM inpatient_claims) - (SELECT count(*) FROM claim_versions) AS dropped_bad_keys,
    (SELECT count(*) FROM claim_versions WHERE claim_start_date IS NULL) AS undated_records,
    (SELECT count(*) FROM claim_versions) - count(*) AS dropped_duplicates,
    count(*) AS records_written,
    count(*) FILTER (claim_year = 1900) AS sentinel_written
FROM claims_bronze_to_silver
