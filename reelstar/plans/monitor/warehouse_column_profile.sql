WITH cells AS (
    SELECT 'dim_peliculas' AS table_name, to_json(t) AS cells FROM dim_peliculas t
    UNION ALL SELECT 'dim_directores', to_json(t) FROM dim_directores t
    UNION ALL SELECT 'dim_tiempo', to_json(t) FROM dim_tiempo t
    UNION ALL SELECT 'fact_table', to_json(t) FROM fact_table t
), cell AS (
    SELECT table_name, unnest(json_keys(cells)) AS column_name, CAST(unnest(cells -> '$.*') AS VARCHAR) AS content
    FROM cells
)
SELECT table_name, column_name, count(*) AS n_rows,
       count(*) FILTER (content = 'null') AS n_null,
       count(DISTINCT content) FILTER (content <> 'null') AS n_distinct,
       count(*) FILTER (NOT starts_with(column_name, 'id_')
                        AND content IN ('0', '0.0', '""', '"N/A"', '"Desconocido"', '"Desconocida"')) AS n_placeholder
FROM cell
GROUP BY ALL
