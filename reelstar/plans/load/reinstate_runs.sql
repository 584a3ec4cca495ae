-- uses: row_lineage, retract_runs
SELECT l.* FROM row_lineage l
JOIN retract_runs r
    ON r.table_name = l.table_name
    AND r.id_pelicula IS NOT DISTINCT FROM l.id_pelicula
    AND r.id_director IS NOT DISTINCT FROM l.id_director
    AND r.id_tiempo IS NOT DISTINCT FROM l.id_tiempo
WHERE r.action = 'removed'
