-- uses: first_offers
SELECT id_director, nombre, fecha_nacimiento, nacionalidad FROM first_offers WHERE table_name = 'dim_directores'
