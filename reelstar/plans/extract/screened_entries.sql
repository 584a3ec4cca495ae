-- Every entry of a valid run with its lookups, and the reason not to load it, if any.
-- uses: listed_movies, valid_runs, movie_details, person_details
SELECT l.*, CAST(l.run_ts AS DATE) AS id_tiempo, m.* EXCLUDE (run_ts, id_pelicula),
       p.fecha_nacimiento, p.nacionalidad,
       CASE WHEN l.id_pelicula IS NULL THEN 'bad_key'
            WHEN m.run_ts IS NULL THEN 'no_detail'
            WHEN m.id_director IS NULL THEN 'no_director'
            WHEN p.run_ts IS NULL THEN 'no_person'
            WHEN length(titulo) > 255 OR length(idioma_original) > 255
                 OR length(nombre) > 255 OR length(nacionalidad) > 255 THEN 'too_long' END AS reason
FROM listed_movies l
JOIN valid_runs r ON r.run_ts = l.run_ts
LEFT JOIN movie_details m ON m.run_ts = l.run_ts AND m.id_pelicula = l.id_pelicula
LEFT JOIN person_details p ON p.run_ts = l.run_ts AND p.id_director = m.id_director
