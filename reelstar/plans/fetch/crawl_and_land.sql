-- uses: latest_answers, listed_movies, movie_details
WITH requests AS (
    SELECT 'listing' AS feed, run_ts, request_key FROM raw_listing
    UNION SELECT 'detail', run_ts, id_pelicula FROM listed_movies
    UNION SELECT 'person', run_ts, id_director FROM listed_movies JOIN movie_details USING (run_ts, id_pelicula)
)
SELECT feed, run_ts, request_key, body IS NOT NULL AS answered, body
FROM requests LEFT JOIN latest_answers USING (feed, run_ts, request_key)
WHERE request_key IS NOT NULL AND run_ts IN (SELECT run_ts FROM feed_runs)
