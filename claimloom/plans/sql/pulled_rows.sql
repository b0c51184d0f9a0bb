-- Each feed row with each good run that pulls it.
-- uses: good_runs stamped_claims
SELECT run_id, feed_seq
FROM good_runs JOIN stamped_claims ON stamp > coalesce(start_mark, TIMESTAMP '-infinity') AND stamp <= started_at
