-- uses: listed_movies, valid_runs
WITH ranks AS (
    SELECT run_ts, id_pelicula, min(number) AS best
    FROM (
        SELECT *, row_number() OVER (PARTITION BY run_ts ORDER BY page, pos) AS number
        FROM listed_movies JOIN valid_runs USING (run_ts)
    )
    GROUP BY ALL
), runs AS (
    SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS previous_run_ts FROM (SELECT DISTINCT run_ts FROM ranks)
)
SELECT r.run_ts, id_pelicula, previous_run_ts,
       min(best) FILTER (k.run_ts = r.run_ts) AS list_rank,
       min(best) FILTER (k.run_ts = previous_run_ts) AS previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'entered'
            WHEN list_rank IS NULL THEN 'left'
            WHEN list_rank < previous_rank THEN 'up'
            WHEN list_rank > previous_rank THEN 'down'
            ELSE 'same' END AS movement
FROM runs r JOIN ranks k ON k.run_ts IN (r.run_ts, previous_run_ts)
WHERE previous_run_ts IS NOT NULL AND id_pelicula IS NOT NULL
GROUP BY r.run_ts, id_pelicula, previous_run_ts
