-- uses: listed_movies, valid_runs, movie_details
WITH gaps AS (
    SELECT run_ts, id_pelicula FROM listed_movies JOIN valid_runs USING (run_ts) WHERE id_pelicula IS NOT NULL
    EXCEPT SELECT run_ts, id_pelicula FROM movie_details
)
SELECT g.*, m.run_ts AS detail_run_ts, id_director, prom_puntuacion, cant_votos, popularidad, recaudacion
FROM gaps g
ASOF LEFT JOIN (SELECT * FROM movie_details WHERE id_director IS NOT NULL) m
    ON m.id_pelicula = g.id_pelicula AND m.run_ts < g.run_ts
