-- uses: first_n_movies, movie_details
SELECT *,
       CASE feed WHEN 'listing' THEN '/discover/movie?language=es&page=' || request_key
                 WHEN 'detail' THEN '/movie/' || request_key
                                    || '?language=es&append_to_response=credits,watch/providers'
                 ELSE '/person/' || request_key || '?language=es' END AS url
FROM (
    SELECT 'listing' AS feed, run_ts, unnest(generate_series(1, (n - 1) // 20 + 1)) AS request_key
    FROM feed_runs WHERE n > 0
    UNION SELECT 'listing', run_ts, request_key FROM raw_listing JOIN feed_runs USING (run_ts) WHERE n IS NULL
    UNION SELECT 'detail', run_ts, id_pelicula FROM first_n_movies
    UNION SELECT 'person', run_ts, id_director FROM first_n_movies JOIN movie_details USING (run_ts, id_pelicula)
)
WHERE request_key IS NOT NULL
