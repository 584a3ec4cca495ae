-- uses: movie_days
SELECT CASE grouping(anio, mes, dia) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       anio, mes, dia, count(*) AS movie_days, count(DISTINCT id_pelicula) AS movies,
       avg(popularidad) AS mean_popularity,
       sum(prom_puntuacion * cant_votos) FILTER (cant_votos > 0)
           / sum(cant_votos) FILTER (cant_votos > 0 AND prom_puntuacion IS NOT NULL) AS mean_rating
FROM movie_days JOIN (SELECT DISTINCT * FROM dim_tiempo) USING (id_tiempo)
GROUP BY ROLLUP (anio, mes, dia)
HAVING count(*) > 0
