-- uses: merged_movies, merged_directors
SELECT CAST(if(anio >= year(fecha_nacimiento), (anio - year(fecha_nacimiento)) // 10 * 10, -1) AS INTEGER) AS age_band,
       count(*) AS credits, count(DISTINCT id_director) AS directors,
       avg(puntuacion) FILTER (puntuacion > 0) AS mean_rating,
       avg(presupuesto) FILTER (presupuesto > 0) AS mean_budget
FROM (SELECT DISTINCT id_pelicula, id_director FROM fact_table)
LEFT JOIN merged_movies USING (id_pelicula)
LEFT JOIN merged_directors USING (id_director)
GROUP BY age_band
