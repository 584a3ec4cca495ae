-- The first offer of each key of each table.
-- uses: offered_rows
SELECT * FROM offered_rows
QUALIFY row_number() OVER (PARTITION BY table_name, id_pelicula, id_director, id_tiempo
                           ORDER BY run_ts, page, pos) = 1
