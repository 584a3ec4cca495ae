-- uses: daily_load
SELECT id_pelicula, CAST(date_trunc('month', id_tiempo) AS DATE) AS month_start,
       CAST(count(*) AS INTEGER) AS days_listed,
       avg(popularity) AS mean_popularity, max(popularity) AS peak_popularity,
       arg_max(votes, id_tiempo) FILTER (votes IS NOT NULL) AS closing_votes,
       arg_max(revenue, id_tiempo) FILTER (revenue IS NOT NULL) AS closing_revenue
FROM (
    SELECT id_pelicula, id_tiempo, max(popularidad) AS popularity, max(cant_votos) AS votes, max(recaudacion) AS revenue
    FROM daily_load WHERE table_name = 'fact_table' GROUP BY ALL
)
GROUP BY ALL
