-- One row per stored movie, with each column's greatest value.
SELECT id_pelicula, max(COLUMNS(* EXCLUDE (id_pelicula))) FROM dim_peliculas GROUP BY id_pelicula
