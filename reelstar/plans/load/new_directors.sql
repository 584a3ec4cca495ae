-- uses: dim_directors
SELECT * FROM dim_directors ANTI JOIN dim_directores USING (id_director)
