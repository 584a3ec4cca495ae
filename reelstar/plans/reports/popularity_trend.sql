-- uses: movie_days
SELECT d.id_pelicula, d.id_tiempo, d.popularidad, CAST(count(p.popularidad) AS INTEGER) AS baseline_days,
       avg(p.popularidad) AS baseline_mean, max(p.popularidad) AS baseline_peak,
       CASE WHEN baseline_mean > 0 THEN d.popularidad / baseline_mean END AS lift
FROM movie_days d
LEFT JOIN movie_days p ON p.id_pelicula = d.id_pelicula AND p.id_tiempo BETWEEN d.id_tiempo - 7 AND d.id_tiempo - 1
WHERE d.popularidad IS NOT NULL
GROUP BY d.id_pelicula, d.id_tiempo, d.popularidad
