-- The typed crew elements of every usable detail response.
-- uses: response_documents
SELECT response_id, number,
       CASE WHEN json_type(member, '$.id') LIKE '%BIGINT' THEN TRY_CAST(member ->> '$.id' AS BIGINT) END AS id,
       CASE WHEN json_type(member, '$.name') = 'VARCHAR' THEN member ->> '$.name' END AS name,
       coalesce((member ->> '$.job') = 'Director', false) AS directs
FROM (
    SELECT response_id,
           unnest(doc -> '$.credits.crew[*]') AS member,
           generate_subscripts(doc -> '$.credits.crew[*]', 1) AS number
    FROM response_documents
    WHERE feed = 'detail' AND usable
)
