-- The records that were due and that no good run pulls.
-- uses: good_runs pulled_rows stamped_claims
SELECT DISTINCT feed_seq, updated_at, clm_id,
    (SELECT run_id FROM good_runs WHERE started_at < stamp ORDER BY started_at DESC, run_id DESC LIMIT 1) AS run_id
FROM stamped_claims
WHERE stamp <= (SELECT max(started_at) FROM good_runs) AND feed_seq NOT IN (SELECT feed_seq FROM pulled_rows)
