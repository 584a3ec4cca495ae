-- uses: unstored_offers, valid_runs
SELECT id_pelicula, id_director, id_tiempo, prom_puntuacion, cant_votos, popularidad, recaudacion,
       id_pelicula NOT IN (SELECT id_pelicula FROM dim_peliculas) AS new_movie,
       id_director NOT IN (SELECT id_director FROM dim_directores) AS new_director
FROM unstored_offers
WHERE table_name = 'fact_table' AND run_ts = (SELECT max(run_ts) FROM valid_runs)
QUALIFY row_number() OVER (PARTITION BY id_pelicula, id_director ORDER BY page, pos) = 1
