-- The rows and pages of each good run.
-- uses: good_runs pulled_rows
SELECT run_id, started_at, start_mark, count(feed_seq) AS rows_pulled,
    ceil(count(feed_seq) / 1000)::BIGINT AS pages_written
FROM good_runs LEFT JOIN pulled_rows USING (run_id)
GROUP BY ALL
