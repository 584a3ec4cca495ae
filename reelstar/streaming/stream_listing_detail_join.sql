-- uses: response_entries, response_numbers
SELECT e.response_id AS listing_response_id, pos, n.response_id AS detail_response_id, e.run_ts, id_pelicula,
       vote_average AS puntuacion, prom_puntuacion, popularidad
FROM response_entries e JOIN response_numbers n ON n.run_ts = e.run_ts AND n.id_pelicula = e.id
