-- Each successful, finished load with the mark that it started from.
WITH good AS (SELECT * FROM load_runs WHERE run_status = 'success' AND finished_at IS NOT NULL)
SELECT run_id, started_at,
    (SELECT max(other.finished_at) FROM good other
     WHERE other.run_id <> run.run_id AND other.finished_at <= run.started_at) AS start_mark
FROM good run
