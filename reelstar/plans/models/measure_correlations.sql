-- uses: movie_days, merged_movies
WITH numbers AS (
    SELECT id_pelicula,
           unnest(['cant_votos', 'duracion', 'popularidad', 'presupuesto', 'prom_puntuacion', 'recaudacion'])
               AS measure,
           unnest([cant_votos, duracion, popularidad, presupuesto, prom_puntuacion, recaudacion]) AS amount
    FROM (SELECT * FROM movie_days QUALIFY id_tiempo = max(id_tiempo) OVER (PARTITION BY id_pelicula))
    LEFT JOIN merged_movies USING (id_pelicula)
), pairs AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b,
           if(a.amount > 0 AND b.amount > 0, a.amount, NULL) AS x,
           if(a.amount > 0 AND b.amount > 0, b.amount, NULL) AS y
    FROM numbers a JOIN numbers b ON a.id_pelicula = b.id_pelicula AND a.measure < b.measure
)
SELECT measure_a, measure_b, count(x) AS movies,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY measure_a, measure_b
