-- Every feed row with its change time, null unless updated_at is a stamp.
SELECT *,
    CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        AND updated_at >= '0001' THEN try_strptime(updated_at, '%Y-%m-%dT%H:%M:%S') END AS stamp
FROM inpatient_claims
