-- uses: unstored_offers
SELECT * FROM unstored_offers
QUALIFY row_number() OVER (PARTITION BY table_name, id_pelicula, id_director, id_tiempo
                           ORDER BY run_ts, page, pos) = 1
