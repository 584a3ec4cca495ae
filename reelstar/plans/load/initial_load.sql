-- uses: enriched_movies
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY id_pelicula ORDER BY run_ts, page, pos) AS of_movie,
           row_number() OVER (PARTITION BY id_director ORDER BY run_ts, page, pos) AS of_director,
           row_number() OVER (PARTITION BY id_pelicula, id_director, id_tiempo ORDER BY run_ts, page, pos) AS of_fact
    FROM enriched_movies
)
SELECT f.id_pelicula, f.id_director, f.id_tiempo, f.prom_puntuacion, f.cant_votos, f.popularidad, f.recaudacion,
       m.titulo, m.anio, m.puntuacion, m.duracion, m.idioma_original, m.presupuesto,
       d.nombre, d.fecha_nacimiento, d.nacionalidad,
       CAST(year(f.id_tiempo) AS INTEGER) AS anio_tiempo, CAST(month(f.id_tiempo) AS INTEGER) AS mes,
       CAST(day(f.id_tiempo) AS INTEGER) AS dia
FROM ranked f
JOIN ranked m ON m.id_pelicula = f.id_pelicula AND m.of_movie = 1
JOIN ranked d ON d.id_director = f.id_director AND d.of_director = 1
WHERE f.of_fact = 1
