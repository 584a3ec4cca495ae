-- uses: response_numbers
SELECT id_pelicula, run_ts, fetched_ts, response_id, prom_puntuacion, cant_votos, popularidad, recaudacion
FROM response_numbers
WHERE coalesce(prom_puntuacion, cant_votos, popularidad, recaudacion) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_pelicula ORDER BY run_ts DESC, fetched_ts DESC, response_id DESC) = 1
