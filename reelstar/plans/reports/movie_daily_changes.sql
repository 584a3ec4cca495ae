-- uses: movie_days
SELECT d.id_pelicula, d.id_tiempo, CAST(d.id_tiempo - p.id_tiempo AS INTEGER) AS gap_days,
       d.prom_puntuacion - p.prom_puntuacion AS rating_change,
       CAST(d.cant_votos AS BIGINT) - p.cant_votos AS votes_change,
       d.popularidad - p.popularidad AS popularity_change,
       d.recaudacion - p.recaudacion AS revenue_change,
       coalesce(votes_change < 0 OR revenue_change < 0, false) AS total_fell
FROM movie_days d
ASOF JOIN movie_days p ON p.id_pelicula = d.id_pelicula AND p.id_tiempo < d.id_tiempo
