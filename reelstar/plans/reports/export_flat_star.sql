-- uses: merged_facts, merged_movies, merged_directors
SELECT * FROM merged_facts
LEFT JOIN merged_movies USING (id_pelicula)
LEFT JOIN merged_directors USING (id_director)
