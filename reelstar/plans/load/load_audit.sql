-- uses: valid_runs, build_star, preview_delta
SELECT run_ts, table_name, coalesce(staged, 0) AS rows_staged, coalesce(inserted, 0) AS rows_inserted
FROM (
    SELECT run_ts, unnest(['dim_peliculas', 'dim_directores', 'dim_tiempo', 'fact_table']) AS table_name
    FROM valid_runs
)
LEFT JOIN (SELECT run_ts, table_name, count(*) AS staged FROM build_star GROUP BY ALL) USING (run_ts, table_name)
LEFT JOIN (SELECT run_ts, table_name, count(*) AS inserted FROM preview_delta GROUP BY ALL) USING (run_ts, table_name)
