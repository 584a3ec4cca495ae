-- The row with the fewest nulls survives, and the greatest among those.
-- uses: stored_rows
SELECT *, count(*) OVER same_key - 1 AS removed
FROM stored_rows s
WINDOW same_key AS (PARTITION BY table_name, id_pelicula, id_director, id_tiempo)
QUALIFY row_number() OVER (
    same_key
    ORDER BY list_count(to_json(s) ->> '$.*') DESC,
             titulo DESC, anio DESC, puntuacion DESC, duracion DESC, idioma_original DESC, presupuesto DESC,
             nombre DESC, fecha_nacimiento DESC, nacionalidad DESC,
             prom_puntuacion DESC, cant_votos DESC, popularidad DESC, recaudacion DESC
) = 1
