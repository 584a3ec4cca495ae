-- The offers whose key the warehouse lacks.
-- uses: offered_rows, stored_rows
SELECT o.* FROM offered_rows o
ANTI JOIN stored_rows s
    ON s.table_name = o.table_name
    AND s.id_pelicula IS NOT DISTINCT FROM o.id_pelicula
    AND s.id_director IS NOT DISTINCT FROM o.id_director
    AND s.id_tiempo IS NOT DISTINCT FROM o.id_tiempo
