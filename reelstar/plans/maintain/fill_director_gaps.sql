-- uses: person_details
WITH found AS (
    SELECT id_director,
           arg_max(fecha_nacimiento, run_ts) FILTER (fecha_nacimiento IS NOT NULL) AS birthday,
           arg_max(nacionalidad, run_ts)
               FILTER (nacionalidad NOT IN ('', 'N/A') AND length(nacionalidad) <= 255) AS country
    FROM person_details GROUP BY ALL
), completed AS (
    SELECT *, coalesce(fecha_nacimiento, birthday) AS new_birthday,
           if(nacionalidad NOT IN ('', 'N/A'), nacionalidad, coalesce(country, nacionalidad)) AS new_country
    FROM dim_directores LEFT JOIN found USING (id_director)
)
SELECT id_director, nombre, new_birthday AS fecha_nacimiento, new_country AS nacionalidad,
       new_birthday IS DISTINCT FROM c.fecha_nacimiento OR new_country IS DISTINCT FROM c.nacionalidad AS filled
FROM completed c
