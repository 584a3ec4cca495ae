-- uses: latest_answers, response_numbers, response_crews
SELECT n.* EXCLUDE (response_id, fetched_ts),
       CASE WHEN json_type(a.doc, '$.spoken_languages[0].name') IS NULL THEN 'Desconocido'
            WHEN json_type(a.doc, '$.spoken_languages[0].name') = 'VARCHAR'
            THEN a.doc ->> '$.spoken_languages[0].name' END AS idioma_original,
       d.id AS id_director, d.name AS nombre
FROM latest_answers a
JOIN response_numbers n ON a.feed = 'detail' AND n.response_id = a.response_id
LEFT JOIN (
    SELECT * FROM response_crews WHERE directs
    QUALIFY number = min(number) OVER (PARTITION BY response_id)
) d ON d.response_id = a.response_id
