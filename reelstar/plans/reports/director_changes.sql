WITH days AS (
    SELECT id_pelicula, id_tiempo, lag(id_tiempo) OVER (PARTITION BY id_pelicula ORDER BY id_tiempo) AS previous_day
    FROM (SELECT DISTINCT id_pelicula, id_tiempo FROM fact_table)
)
SELECT d.id_pelicula, d.id_tiempo, f.id_director, d.previous_day,
       if(max(f.id_tiempo) = d.id_tiempo, 'added', 'removed') AS movement
FROM days d
JOIN fact_table f ON f.id_pelicula = d.id_pelicula AND f.id_tiempo BETWEEN d.previous_day AND d.id_tiempo
GROUP BY d.id_pelicula, d.id_tiempo, f.id_director, d.previous_day
HAVING count(DISTINCT f.id_tiempo) = 1
