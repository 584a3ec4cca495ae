-- uses: warehouse_integrity, first_offers
SELECT m.table_name, m.id_pelicula, m.id_director, m.id_tiempo, titulo,
       coalesce(CAST(year(m.id_tiempo) AS INTEGER), anio) AS anio, puntuacion, duracion, idioma_original, presupuesto,
       nombre, fecha_nacimiento, nacionalidad,
       CAST(month(m.id_tiempo) AS INTEGER) AS mes, CAST(day(m.id_tiempo) AS INTEGER) AS dia,
       prom_puntuacion, cant_votos, popularidad, recaudacion
FROM warehouse_integrity m
LEFT JOIN first_offers o
    ON o.table_name = m.table_name
    AND coalesce(o.id_pelicula, o.id_director) = coalesce(m.id_pelicula, m.id_director)
WHERE finding = 'missing_key' AND (m.table_name = 'dim_tiempo' OR o.table_name IS NOT NULL)
