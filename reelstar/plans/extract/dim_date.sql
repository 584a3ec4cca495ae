-- uses: first_offers
SELECT id_tiempo, anio, mes, dia FROM first_offers WHERE table_name = 'dim_tiempo'
