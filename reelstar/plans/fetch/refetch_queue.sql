-- uses: response_documents, listed_movies, movie_details
WITH wanted AS (
    SELECT 'listing' AS feed, run_ts, request_key FROM raw_listing
    UNION SELECT 'detail', run_ts, id_pelicula FROM listed_movies
    UNION SELECT 'person', run_ts, id_director FROM movie_details
)
SELECT feed, run_ts, request_key, count(response_id) AS tries,
       last(status ORDER BY fetched_ts, response_id) AS last_status, count(response_id) >= 6 AS exhausted
FROM wanted LEFT JOIN response_documents USING (feed, run_ts, request_key)
WHERE request_key IS NOT NULL
GROUP BY feed, run_ts, request_key
HAVING count(*) FILTER (usable) = 0
