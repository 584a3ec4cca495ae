-- uses: run_validation, quarantine_rejects, unstored_offers
WITH outcomes AS (
    SELECT run_ts,
           CASE WHEN verdict = 'bad_page' THEN verdict
                WHEN count(reason) > 0 THEN 'rejected'
                ELSE 'loaded' END AS outcome,
           count(reason) AS rejected
    FROM run_validation LEFT JOIN quarantine_rejects USING (run_ts)
    WHERE verdict <> 'unfinished'
    GROUP BY run_ts, verdict
), appended AS (
    SELECT run_ts, table_name FROM unstored_offers
    WHERE run_ts IN (SELECT run_ts FROM outcomes WHERE outcome = 'loaded')
    QUALIFY row_number() OVER (PARTITION BY table_name, id_pelicula, id_director, id_tiempo ORDER BY run_ts) = 1
)
SELECT run_ts, outcome, rejected,
       count(*) FILTER (table_name = 'dim_peliculas') AS new_movies,
       count(*) FILTER (table_name = 'dim_directores') AS new_directors,
       count(*) FILTER (table_name = 'dim_tiempo') AS new_dates,
       count(*) FILTER (table_name = 'fact_table') AS new_facts
FROM outcomes LEFT JOIN appended USING (run_ts)
GROUP BY ALL
