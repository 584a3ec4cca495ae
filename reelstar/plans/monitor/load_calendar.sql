WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(id_tiempo), max(id_tiempo), INTERVAL 1 DAY)) AS DATE) AS id_tiempo
    FROM (SELECT id_tiempo FROM dim_tiempo UNION SELECT id_tiempo FROM fact_table)
), facts AS (
    SELECT *, min(id_tiempo) OVER (PARTITION BY id_pelicula) AS debut FROM fact_table
), counts AS (
    SELECT c.id_tiempo,
           (SELECT count(*) FROM dim_tiempo d WHERE d.id_tiempo = c.id_tiempo) AS date_rows,
           count(id_pelicula) AS fact_rows,
           count(DISTINCT id_pelicula) AS movies,
           count(DISTINCT id_pelicula) FILTER (debut = c.id_tiempo) AS new_movies
    FROM calendar c LEFT JOIN facts f ON f.id_tiempo = c.id_tiempo
    GROUP BY c.id_tiempo
)
SELECT *, if(date_rows > 0, if(fact_rows > 0, 'loaded', 'no_facts'), if(fact_rows > 0, 'no_date', 'missed')) AS state
FROM counts
