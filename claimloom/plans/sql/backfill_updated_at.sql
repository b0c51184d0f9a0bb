-- Each record's stamp, or a minute of its own from the base time.
-- uses: stamped_claims
WITH records AS (SELECT DISTINCT feed_seq, updated_at, stamp FROM stamped_claims)
SELECT feed_seq, updated_at, false AS was_backfilled FROM records WHERE stamp IS NOT NULL
UNION ALL
SELECT feed_seq,
    strftime(TIMESTAMP '2026-01-01' + to_minutes(row_number() OVER (ORDER BY feed_seq) - 1), '%Y-%m-%dT%H:%M:%S'),
    true
FROM records WHERE stamp IS NULL
