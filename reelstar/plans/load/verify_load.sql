-- uses: latest_run_load, enriched_movies, valid_runs
WITH facts AS (
    SELECT * FROM fact_table WHERE id_tiempo IN (SELECT CAST(run_ts AS DATE) FROM valid_runs)
    UNION ALL BY NAME
    SELECT * EXCLUDE (new_movie, new_director) FROM latest_run_load
), stored AS (
    SELECT id_pelicula, id_director, id_tiempo, count(*) AS stored_rows,
           bool_and(EXISTS (
               SELECT 1 FROM enriched_movies e
               WHERE e.id_pelicula = f.id_pelicula AND e.id_director = f.id_director AND e.id_tiempo = f.id_tiempo
                 AND e.prom_puntuacion IS NOT DISTINCT FROM f.prom_puntuacion
                 AND e.cant_votos IS NOT DISTINCT FROM f.cant_votos
                 AND e.popularidad IS NOT DISTINCT FROM f.popularidad
                 AND e.recaudacion IS NOT DISTINCT FROM f.recaudacion
           )) AS all_offered
    FROM facts f
    GROUP BY id_pelicula, id_director, id_tiempo
), offered AS (
    SELECT id_pelicula, id_director, id_tiempo, min(run_ts) AS run_ts, count(*) AS offers
    FROM enriched_movies
    GROUP BY ALL
)
SELECT id_pelicula, id_director, id_tiempo, run_ts, coalesce(offers, 0) AS offers,
       coalesce(stored_rows, 0) AS stored_rows,
       CASE WHEN all_offered IS NULL THEN 'missing'
            WHEN run_ts IS NULL THEN 'unsourced'
            WHEN all_offered THEN 'confirmed'
            ELSE 'differs' END AS state
FROM offered FULL JOIN stored USING (id_pelicula, id_director, id_tiempo)
