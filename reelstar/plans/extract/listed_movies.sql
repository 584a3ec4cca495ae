-- uses: response_entries, latest_answers
SELECT run_ts, page, pos, id AS id_pelicula, title AS titulo,
       CASE WHEN regexp_full_match(left(release_date, 4), '[0-9]{4}')
            THEN CAST(left(release_date, 4) AS INTEGER) END AS anio,
       vote_average AS puntuacion
FROM response_entries
WHERE response_id IN (SELECT response_id FROM latest_answers WHERE feed = 'listing')
