-- uses: first_offers
SELECT id_pelicula, id_director, id_tiempo, prom_puntuacion, cant_votos, popularidad, recaudacion
FROM first_offers WHERE table_name = 'fact_table'
