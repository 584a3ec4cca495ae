-- uses: response_documents
WITH reports AS (
    SELECT request_key AS id_pelicula, run_ts, doc -> '$."watch/providers".results' AS results
    FROM response_documents
    WHERE feed = 'detail' AND json_type(doc, '$."watch/providers".results') = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY run_ts DESC, fetched_ts DESC, response_id DESC) = 1
)
SELECT DISTINCT id_pelicula, c.key AS country, k.key AS kind, p.value ->> '$.name' AS provider, run_ts
FROM reports, json_each(results) c, json_each(c.value) k, json_each(k.value) p
WHERE c.type = 'OBJECT' AND k.type = 'ARRAY' AND json_type(p.value, '$.name') = 'VARCHAR'
