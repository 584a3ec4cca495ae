-- uses: merged_facts, merged_directors
SELECT id_director, nombre, nacionalidad, count(DISTINCT id_pelicula) AS movies,
       CAST(count(DISTINCT id_tiempo) AS INTEGER) AS days_listed,
       sum(recaudacion) FILTER (closing AND recaudacion > 0) AS revenue,
       first(id_pelicula ORDER BY recaudacion DESC, id_pelicula) FILTER (closing AND recaudacion > 0) AS top_movie,
       sum(prom_puntuacion * cant_votos) FILTER (closing AND cant_votos > 0)
           / sum(cant_votos) FILTER (closing AND cant_votos > 0 AND prom_puntuacion IS NOT NULL) AS rating
FROM (
    SELECT *, id_tiempo = max(id_tiempo) OVER (PARTITION BY id_pelicula, id_director) AS closing FROM merged_facts
)
LEFT JOIN merged_directors USING (id_director)
GROUP BY id_director, nombre, nacionalidad
