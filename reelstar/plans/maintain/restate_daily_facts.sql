-- uses: enriched_movies
WITH latest AS (
    SELECT id_pelicula, id_director, id_tiempo, prom_puntuacion, cant_votos, popularidad, recaudacion
    FROM enriched_movies
    QUALIFY row_number() OVER (PARTITION BY id_pelicula, id_tiempo ORDER BY run_ts DESC, page, pos) = 1
)
SELECT *, 'replaced' AS action FROM latest SEMI JOIN fact_table USING (id_pelicula, id_tiempo)
UNION ALL
SELECT *, 'inserted' FROM latest ANTI JOIN fact_table USING (id_pelicula, id_tiempo)
UNION ALL
SELECT *, 'kept' FROM fact_table ANTI JOIN latest USING (id_pelicula, id_tiempo)
WHERE id_tiempo IN (SELECT id_tiempo FROM latest)
