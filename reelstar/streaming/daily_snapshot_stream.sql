-- uses: unstored_offers
SELECT o.* EXCLUDE (run_ts, page, pos)
FROM unstored_offers o JOIN feed_runs r ON r.run_ts = o.run_ts
QUALIFY row_number() OVER (PARTITION BY table_name, id_pelicula, id_director, id_tiempo
                           ORDER BY r.landed_ts, o.run_ts, page, pos) = 1
