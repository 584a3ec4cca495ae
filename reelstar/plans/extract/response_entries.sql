-- The typed elements of every usable listing response.
-- uses: response_documents
SELECT response_id, run_ts, request_key AS page, CAST(number - 1 AS INTEGER) AS pos,
       CASE WHEN json_type(entry, '$.id') LIKE '%BIGINT' THEN TRY_CAST(entry ->> '$.id' AS BIGINT) END AS id,
       CASE WHEN json_type(entry, '$.title') = 'VARCHAR' THEN entry ->> '$.title' END AS title,
       CASE WHEN json_type(entry, '$.release_date') = 'VARCHAR' THEN entry ->> '$.release_date' END AS release_date,
       TRY_CAST(CAST(entry -> '$.vote_average' AS VARCHAR) AS DOUBLE) AS vote_average
FROM (
    SELECT *, unnest(doc -> '$.results[*]') AS entry, generate_subscripts(doc -> '$.results[*]', 1) AS number
    FROM response_documents
    WHERE feed = 'listing' AND usable
)
