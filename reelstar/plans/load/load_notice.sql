-- uses: valid_runs, screened_entries, preview_delta
WITH listed AS (
    SELECT run_ts, count(pos) AS entries, count(reason) AS rejected
    FROM valid_runs LEFT JOIN screened_entries USING (run_ts)
    GROUP BY run_ts
), counted AS (
    SELECT run_ts, entries, rejected,
           count(*) FILTER (table_name = 'dim_peliculas') AS new_movies,
           count(*) FILTER (table_name = 'dim_directores') AS new_directors,
           count(*) FILTER (table_name = 'dim_tiempo') AS new_dates,
           count(*) FILTER (table_name = 'fact_table') AS new_facts
    FROM listed LEFT JOIN preview_delta USING (run_ts)
    GROUP BY ALL
)
SELECT *,
       format('Loaded run {}: entries {}, rejected {}, new movies {}, new directors {}, new dates {}, new facts {}',
              CAST(run_ts AS VARCHAR), entries, rejected, new_movies, new_directors, new_dates, new_facts) AS message
FROM counted
