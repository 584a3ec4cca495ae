-- What each entry and each valid run offers to the four tables, side by side.
-- uses: enriched_movies, valid_runs
SELECT table_name, id_pelicula, id_director, id_tiempo, titulo, anio, puntuacion, duracion, idioma_original,
       presupuesto, nombre, fecha_nacimiento, nacionalidad, mes, dia,
       prom_puntuacion, cant_votos, popularidad, recaudacion, run_ts, page, pos
FROM (
    SELECT 'dim_peliculas' AS table_name, run_ts, page, pos,
           id_pelicula, titulo, anio, puntuacion, duracion, idioma_original, presupuesto
    FROM enriched_movies
    UNION ALL BY NAME
    SELECT 'dim_directores' AS table_name, run_ts, page, pos, id_director, nombre, fecha_nacimiento, nacionalidad
    FROM enriched_movies
    UNION ALL BY NAME
    SELECT 'dim_tiempo' AS table_name, run_ts, CAST(run_ts AS DATE) AS id_tiempo,
           CAST(year(run_ts) AS INTEGER) AS anio, CAST(month(run_ts) AS INTEGER) AS mes,
           CAST(day(run_ts) AS INTEGER) AS dia
    FROM valid_runs
    UNION ALL BY NAME
    SELECT 'fact_table' AS table_name, run_ts, page, pos,
           id_pelicula, id_director, id_tiempo, prom_puntuacion, cant_votos, popularidad, recaudacion
    FROM enriched_movies
)
