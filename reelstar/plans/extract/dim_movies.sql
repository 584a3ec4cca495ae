-- uses: first_offers
SELECT id_pelicula, titulo, anio, puntuacion, duracion, idioma_original, presupuesto
FROM first_offers WHERE table_name = 'dim_peliculas'
