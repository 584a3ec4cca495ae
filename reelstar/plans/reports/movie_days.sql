-- One row per movie and day, with each measure's greatest value.
SELECT id_pelicula, id_tiempo, max(COLUMNS(* EXCLUDE (id_pelicula, id_director, id_tiempo)))
FROM fact_table GROUP BY id_pelicula, id_tiempo
