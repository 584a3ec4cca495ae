-- uses: movie_days
SELECT id_pelicula, min(id_tiempo) AS first_day, max(id_tiempo) AS last_day,
       CAST(count(*) AS INTEGER) AS load_days, max(popularidad) AS peak_popularity,
       max(id_tiempo) = (SELECT max(id_tiempo) FROM fact_table) AS ongoing
FROM (
    SELECT *, dense_rank() OVER (ORDER BY id_tiempo)
              - row_number() OVER (PARTITION BY id_pelicula ORDER BY id_tiempo) AS island
    FROM movie_days
)
GROUP BY id_pelicula, island
