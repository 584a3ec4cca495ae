SELECT id_tiempo, count(*) AS n_rows, count(DISTINCT row(id_pelicula, id_director)) AS n_keys,
       CAST(sum(cant_votos) AS BIGINT) AS votes, sum(recaudacion) AS revenue
FROM fact_table
GROUP BY id_tiempo
