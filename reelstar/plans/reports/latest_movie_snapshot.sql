-- uses: movie_days, merged_movies
SELECT id_pelicula, titulo, min(id_tiempo) OVER movie AS first_day, id_tiempo AS last_day,
       CAST(count(*) OVER movie AS INTEGER) AS days_listed,
       prom_puntuacion, cant_votos, popularidad, recaudacion, puntuacion,
       CASE WHEN prom_puntuacion <> 0 AND puntuacion <> 0 THEN prom_puntuacion - puntuacion END AS rating_drift
FROM movie_days LEFT JOIN merged_movies USING (id_pelicula)
WINDOW movie AS (PARTITION BY id_pelicula)
QUALIFY id_tiempo = max(id_tiempo) OVER movie
