-- All rows of the four warehouse tables, side by side.
SELECT table_name, id_pelicula, id_director, id_tiempo, titulo, anio, puntuacion, duracion, idioma_original,
       presupuesto, nombre, fecha_nacimiento, nacionalidad, mes, dia,
       prom_puntuacion, cant_votos, popularidad, recaudacion
FROM (
    SELECT 'dim_peliculas' AS table_name, * FROM dim_peliculas
    UNION ALL BY NAME SELECT 'dim_directores' AS table_name, * FROM dim_directores
    UNION ALL BY NAME SELECT 'dim_tiempo' AS table_name, * FROM dim_tiempo
    UNION ALL BY NAME SELECT 'fact_table' AS table_name, * FROM fact_table
)
