-- The manifest rows of the runs that may be loaded.
-- uses: run_validation
SELECT * FROM feed_runs WHERE run_ts IN (SELECT run_ts FROM run_validation WHERE verdict = 'valid')
