-- uses: movie_days
WITH calendar AS (
    SELECT id_pelicula,
           CAST(unnest(generate_series(min(id_tiempo), max(id_tiempo), INTERVAL 1 DAY)) AS DATE) AS id_tiempo
    FROM movie_days GROUP BY id_pelicula
)
SELECT c.id_pelicula, c.id_tiempo,
       last_value(prom_puntuacion IGNORE NULLS) OVER so_far AS prom_puntuacion,
       last_value(cant_votos IGNORE NULLS) OVER so_far AS cant_votos,
       last_value(popularidad IGNORE NULLS) OVER so_far AS popularidad,
       last_value(recaudacion IGNORE NULLS) OVER so_far AS recaudacion,
       CAST(c.id_tiempo - max(d.id_tiempo) OVER so_far AS INTEGER) AS age_days
FROM calendar c LEFT JOIN movie_days d ON d.id_pelicula = c.id_pelicula AND d.id_tiempo = c.id_tiempo
WINDOW so_far AS (PARTITION BY c.id_pelicula ORDER BY c.id_tiempo)
