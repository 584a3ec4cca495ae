-- A table is complete from the attempt that first reaches its append.
-- uses: stored_rows, preview_delta
WITH attempts AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS attempt, *
    FROM (VALUES ('dim_peliculas', 1), ('dim_directores', 2), ('dim_tiempo', 3), ('fact_table', 4)) t(table_name, turn)
), sizes AS (
    SELECT table_name, count(*) AS n_rows, count(DISTINCT row(id_pelicula, id_director, id_tiempo)) AS n_keys
    FROM stored_rows GROUP BY ALL
), growth AS (
    SELECT table_name, count(*) AS added FROM preview_delta GROUP BY ALL
)
SELECT attempt, a.table_name,
       coalesce(n_rows, 0) + coalesce(added, 0) AS n_rows,
       coalesce(n_keys, 0) + coalesce(added, 0) AS n_keys
FROM attempts a
LEFT JOIN sizes s ON s.table_name = a.table_name
LEFT JOIN growth g ON g.table_name = a.table_name AND attempt >= turn
