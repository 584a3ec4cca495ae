-- uses: fact_snapshot
SELECT * FROM fact_snapshot ANTI JOIN fact_table USING (id_pelicula, id_director, id_tiempo)
