-- uses: merged_movies
SELECT id_pelicula, title_key, anio,
       min(id_pelicula) OVER twins AS group_id, count(*) OVER twins AS group_size
FROM (SELECT *, trim(regexp_replace(lower(titulo), '[ \t\n\r]+', ' ', 'g'), ' ') AS title_key FROM merged_movies)
WHERE anio IS NOT NULL AND title_key <> ''
WINDOW twins AS (PARTITION BY title_key, anio)
QUALIFY group_size > 1
