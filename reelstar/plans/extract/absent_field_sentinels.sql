-- uses: latest_answers
SELECT run_ts, request_key AS id_pelicula, field,
       TRY_CAST(CAST(json_extract(doc, '$.' || field) AS VARCHAR) AS DOUBLE) AS amount,
       CASE WHEN list_contains(json_keys(doc), field) THEN NULL
            WHEN field = 'runtime' THEN 'Desconocida'
            ELSE 'Desconocido' END AS sentinel
FROM (
    SELECT *, unnest(['popularity', 'budget', 'revenue', 'vote_count', 'vote_average', 'runtime']) AS field
    FROM latest_answers
    WHERE feed = 'detail'
)
