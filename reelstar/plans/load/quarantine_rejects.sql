-- uses: screened_entries
SELECT run_ts, page, pos, id_pelicula, reason FROM screened_entries WHERE reason IS NOT NULL
