-- The crew members with an id, in each movie's newest document that has a crew list.
-- uses: response_documents, response_crews
SELECT request_key AS id_pelicula, number, id, name, directs
FROM (
    SELECT request_key, response_id FROM response_documents
    WHERE feed = 'detail' AND json_type(doc, '$.credits.crew') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY run_ts DESC, fetched_ts DESC, response_id DESC) = 1
)
JOIN response_crews USING (response_id)
WHERE id IS NOT NULL
