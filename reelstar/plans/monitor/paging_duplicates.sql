-- uses: listed_movies
SELECT run_ts, id_pelicula, count(*) AS entries, count(DISTINCT page) AS pages,
       count(DISTINCT row(titulo, anio, puntuacion)) AS versions,
       min(page) AS first_page, first(pos ORDER BY page, pos) AS first_pos,
       first(puntuacion ORDER BY page, pos) AS puntuacion
FROM listed_movies
WHERE id_pelicula IS NOT NULL
GROUP BY run_ts, id_pelicula
HAVING count(*) > 1
