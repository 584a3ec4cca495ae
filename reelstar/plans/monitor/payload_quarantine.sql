-- uses: response_documents
SELECT feed, response_id, run_ts, request_key, status,
       CASE WHEN status IS NULL THEN 'no_answer'
            WHEN status <> 200 THEN 'http_error'
            WHEN doc IS NULL THEN 'not_object'
            ELSE 'missing_field' END AS reason
FROM response_documents
WHERE NOT usable
