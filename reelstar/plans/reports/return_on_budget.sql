-- uses: movie_days, merged_movies
WITH earners AS (
    SELECT id_pelicula, anio, presupuesto, recaudacion,
           recaudacion - presupuesto AS profit, recaudacion / presupuesto AS multiple
    FROM movie_days JOIN merged_movies USING (id_pelicula)
    WHERE recaudacion > 0 AND presupuesto > 0
    QUALIFY id_tiempo = max(id_tiempo) OVER (PARTITION BY id_pelicula)
)
SELECT *, rank() OVER (PARTITION BY anio ORDER BY multiple DESC) AS year_rank,
       median(multiple) OVER (PARTITION BY anio) AS year_median
FROM earners
