-- uses: latest_answers
SELECT run_ts, request_key AS id_director,
       CASE WHEN regexp_full_match(doc ->> '$.birthday', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND (doc ->> '$.birthday') >= '0001'
            THEN TRY_CAST(doc ->> '$.birthday' AS DATE) END AS fecha_nacimiento,
       CASE WHEN json_type(doc, '$.place_of_birth') = 'VARCHAR' AND (doc ->> '$.place_of_birth') <> ''
            THEN string_split(doc ->> '$.place_of_birth', ', ')[-1] ELSE 'N/A' END AS nacionalidad
FROM latest_answers
WHERE feed = 'person'
