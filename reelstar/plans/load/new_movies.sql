-- uses: dim_movies
SELECT * FROM dim_movies ANTI JOIN dim_peliculas USING (id_pelicula)
