-- uses: screened_entries
SELECT run_ts, page, pos, id_pelicula, id_director, id_tiempo, titulo, anio, puntuacion, duracion,
       idioma_original, presupuesto, nombre, fecha_nacimiento, nacionalidad,
       prom_puntuacion, cant_votos, popularidad, recaudacion
FROM screened_entries
WHERE reason IS NULL
