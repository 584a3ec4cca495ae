-- uses: enriched_movies
WITH sightings AS (
    SELECT *, row(titulo, anio, puntuacion, duracion, idioma_original, presupuesto) AS content
    FROM enriched_movies
    QUALIFY row_number() OVER (PARTITION BY id_pelicula, run_ts ORDER BY page, pos) = 1
), starts AS (
    SELECT * FROM sightings
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id_pelicula ORDER BY run_ts)
)
SELECT id_pelicula, CAST(row_number() OVER movie AS INTEGER) AS version_no,
       titulo, anio, puntuacion, duracion, idioma_original, presupuesto,
       run_ts AS valid_from, lead(run_ts) OVER movie AS valid_to
FROM starts
WINDOW movie AS (PARTITION BY id_pelicula ORDER BY run_ts)
