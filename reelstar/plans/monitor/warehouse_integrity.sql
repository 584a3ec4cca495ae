-- uses: stored_rows
WITH stored_keys AS (
    SELECT table_name, id_pelicula, id_director, id_tiempo, count(*) AS n_rows, count(DISTINCT s) AS versions
    FROM stored_rows s GROUP BY ALL
), used_keys AS (
    SELECT CASE WHEN id_pelicula IS NOT NULL THEN 'dim_peliculas'
                WHEN id_director IS NOT NULL THEN 'dim_directores'
                ELSE 'dim_tiempo' END AS table_name,
           id_pelicula, id_director, id_tiempo, count(*) AS n_rows
    FROM fact_table GROUP BY GROUPING SETS (id_pelicula, id_director, id_tiempo)
)
SELECT if(versions = 1, 'copied_key', 'conflicting_key') AS finding, * EXCLUDE (versions)
FROM stored_keys WHERE n_rows > 1
UNION ALL
SELECT if(u.n_rows IS NULL, 'unused_key', 'missing_key'), coalesce(s.table_name, u.table_name),
       coalesce(s.id_pelicula, u.id_pelicula), coalesce(s.id_director, u.id_director),
       coalesce(s.id_tiempo, u.id_tiempo), coalesce(s.n_rows, u.n_rows)
FROM (SELECT * FROM stored_keys WHERE table_name <> 'fact_table') s
FULL JOIN used_keys u
    ON s.id_pelicula IS NOT DISTINCT FROM u.id_pelicula
    AND s.id_director IS NOT DISTINCT FROM u.id_director
    AND s.id_tiempo IS NOT DISTINCT FROM u.id_tiempo
WHERE s.n_rows IS NULL OR u.n_rows IS NULL
