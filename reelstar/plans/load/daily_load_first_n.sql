-- uses: unstored_offers, first_n_movies
SELECT o.* EXCLUDE (run_ts, page, pos)
FROM unstored_offers o
LEFT JOIN first_n_movies f ON f.run_ts = o.run_ts AND f.page = o.page AND f.pos = o.pos
WHERE o.table_name = 'dim_tiempo' OR f.list_rank IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.table_name, o.id_pelicula, o.id_director, o.id_tiempo
                           ORDER BY o.run_ts, o.page, o.pos) = 1
