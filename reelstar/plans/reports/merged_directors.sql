-- One row per stored director, with each column's greatest value.
SELECT id_director, max(COLUMNS(* EXCLUDE (id_director))) FROM dim_directores GROUP BY id_director
