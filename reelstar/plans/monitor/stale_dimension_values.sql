-- uses: offered_rows, stored_rows
WITH current_rows AS (
    SELECT * FROM offered_rows
    WHERE table_name IN ('dim_peliculas', 'dim_directores')
    QUALIFY row_number() OVER (PARTITION BY id_pelicula, id_director ORDER BY run_ts DESC, page, pos) = 1
), compared AS (
    SELECT c.table_name, coalesce(c.id_pelicula, c.id_director) AS id, c.run_ts, to_json(c) AS fed, to_json(s) AS kept,
           unnest(if(c.table_name = 'dim_peliculas',
                     ['titulo', 'anio', 'puntuacion', 'duracion', 'idioma_original', 'presupuesto'],
                     ['nombre', 'fecha_nacimiento', 'nacionalidad'])) AS column_name
    FROM current_rows c
    JOIN stored_rows s
        ON s.table_name = c.table_name
        AND coalesce(s.id_pelicula, s.id_director) = coalesce(c.id_pelicula, c.id_director)
)
SELECT table_name, id, column_name, run_ts,
       CASE WHEN count(fed ->> column_name) = 0 THEN 'lost'
            WHEN count(kept ->> column_name) = 0 THEN 'gained'
            ELSE 'changed' END AS difference
FROM compared
GROUP BY table_name, id, column_name, run_ts
HAVING bool_and((fed ->> column_name) IS DISTINCT FROM (kept ->> column_name))
