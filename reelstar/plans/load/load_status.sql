-- uses: valid_runs, listed_movies, first_n_movies
WITH responses AS (
    SELECT run_ts FROM raw_listing UNION ALL SELECT run_ts FROM raw_detail UNION ALL SELECT run_ts FROM raw_person
), loaded AS (
    SELECT *, (SELECT count(*) FROM listed_movies l WHERE l.run_ts = r.run_ts)
              - (SELECT count(*) FROM first_n_movies f WHERE f.run_ts = r.run_ts) AS entries_left
    FROM valid_runs r
)
SELECT run_ts, 'loaded' AS state, n AS row_limit, 0 AS new_responses, entries_left, entries_left > 0 AS pending
FROM loaded
UNION ALL
SELECT run_ts, 'new', NULL, (SELECT count(*) FROM responses l WHERE l.run_ts = r.run_ts), NULL, true
FROM feed_runs r
WHERE run_ts NOT IN (SELECT run_ts FROM valid_runs)
