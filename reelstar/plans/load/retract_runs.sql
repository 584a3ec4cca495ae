-- uses: preview_delta, unstored_offers, valid_runs
WITH withdrawn AS (
    SELECT run_ts FROM valid_runs ORDER BY run_ts LIMIT 2
), heirs AS (
    SELECT * FROM unstored_offers
    WHERE run_ts NOT IN (SELECT run_ts FROM withdrawn)
    QUALIFY row_number() OVER (PARTITION BY table_name, id_pelicula, id_director, id_tiempo
                               ORDER BY run_ts, page, pos) = 1
)
SELECT a.table_name, a.id_pelicula, a.id_director, a.id_tiempo,
       h.* EXCLUDE (table_name, id_pelicula, id_director, id_tiempo, run_ts, page, pos),
       CASE WHEN h.run_ts IS NULL THEN 'removed' ELSE 'replaced' END AS action, h.run_ts
FROM preview_delta a
LEFT JOIN heirs h
    ON h.table_name = a.table_name
    AND h.id_pelicula IS NOT DISTINCT FROM a.id_pelicula
    AND h.id_director IS NOT DISTINCT FROM a.id_director
    AND h.id_tiempo IS NOT DISTINCT FROM a.id_tiempo
WHERE a.run_ts IN (SELECT run_ts FROM withdrawn)
