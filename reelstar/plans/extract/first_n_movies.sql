-- uses: listed_movies, valid_runs
SELECT run_ts, page, pos, row_number() OVER (PARTITION BY run_ts ORDER BY page, pos) AS list_rank,
       id_pelicula, titulo
FROM listed_movies JOIN valid_runs USING (run_ts)
QUALIFY n IS NULL OR list_rank <= n
