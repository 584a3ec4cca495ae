-- The first offer of each new key that no run offers within its row limit. Every run offers its date within it.
-- uses: unstored_offers, first_n_movies
SELECT o.* EXCLUDE (page, pos)
FROM unstored_offers o
LEFT JOIN first_n_movies f ON f.run_ts = o.run_ts AND f.page = o.page AND f.pos = o.pos
WHERE o.table_name <> 'dim_tiempo'
WINDOW same_key AS (PARTITION BY o.table_name, o.id_pelicula, o.id_director, o.id_tiempo)
QUALIFY count(f.list_rank) OVER same_key = 0 AND row_number() OVER (same_key ORDER BY o.run_ts, o.page, o.pos) = 1
