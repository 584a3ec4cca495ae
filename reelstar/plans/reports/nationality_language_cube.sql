-- uses: merged_facts, merged_movies, merged_directors
SELECT ['both', 'country', 'language', 'all'][grouping(nacionalidad, idioma_original) + 1] AS grain,
       nacionalidad, idioma_original, count(*) AS facts, count(DISTINCT id_pelicula) AS movies,
       count(DISTINCT id_director) AS directors, avg(popularidad) AS mean_popularity
FROM (
    SELECT id_pelicula, id_director, popularidad, coalesce(nacionalidad, 'N/A') AS nacionalidad,
           coalesce(idioma_original, 'Desconocido') AS idioma_original
    FROM merged_facts
    LEFT JOIN merged_movies USING (id_pelicula)
    LEFT JOIN merged_directors USING (id_director)
)
GROUP BY CUBE (nacionalidad, idioma_original)
HAVING count(*) > 0
