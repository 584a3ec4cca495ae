-- uses: movie_days, merged_movies
WITH chart AS (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY id_tiempo ORDER BY popularidad DESC, id_pelicula) AS INTEGER) AS place
    FROM movie_days WHERE popularidad IS NOT NULL
    QUALIFY place <= 15
)
SELECT c.id_tiempo, c.place, c.id_pelicula, titulo, c.popularidad, p.place AS previous_place,
       CAST(count(*) OVER (PARTITION BY c.id_pelicula ORDER BY c.id_tiempo) AS INTEGER) AS days_in_chart
FROM chart c
LEFT JOIN chart p ON p.id_pelicula = c.id_pelicula AND p.id_tiempo = c.id_tiempo - 1
LEFT JOIN merged_movies m ON m.id_pelicula = c.id_pelicula
