-- uses: enriched_movies
WITH current_rows AS (
    SELECT id_pelicula, titulo, anio, puntuacion, duracion, idioma_original, presupuesto
    FROM enriched_movies
    QUALIFY row_number() OVER (PARTITION BY id_pelicula ORDER BY run_ts DESC, page, pos) = 1
), other_rows AS (
    SELECT * FROM dim_peliculas EXCEPT SELECT * FROM current_rows
)
SELECT *,
       CASE WHEN id_pelicula NOT IN (SELECT id_pelicula FROM dim_peliculas) THEN 'inserted'
            WHEN id_pelicula IN (SELECT id_pelicula FROM other_rows) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM current_rows
UNION ALL
SELECT *, 'kept' FROM dim_peliculas ANTI JOIN current_rows USING (id_pelicula)
