-- The latest usable response of each request.
-- uses: response_documents
SELECT * FROM response_documents
WHERE usable
QUALIFY row_number() OVER (PARTITION BY feed, run_ts, request_key ORDER BY fetched_ts DESC, response_id DESC) = 1
