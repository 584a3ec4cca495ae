-- uses: latest_credits
SELECT id_pelicula, id AS id_director,
       CAST(row_number() OVER (PARTITION BY id_pelicula ORDER BY min(number)) AS INTEGER) AS director_no,
       first(name ORDER BY number) AS nombre
FROM latest_credits
WHERE directs
GROUP BY id_pelicula, id
