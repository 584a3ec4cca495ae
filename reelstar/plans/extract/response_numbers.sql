-- The six numbers of every usable detail response. Quoted text fails the cast, as its quotes are kept.
-- uses: response_documents
SELECT response_id, run_ts, fetched_ts, request_key AS id_pelicula,
       TRY_CAST(CAST(doc -> '$.vote_average' AS VARCHAR) AS DOUBLE) AS prom_puntuacion,
       CASE WHEN json_type(doc, '$.vote_count') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.vote_count' AS INTEGER) END AS cant_votos,
       TRY_CAST(CAST(doc -> '$.popularity' AS VARCHAR) AS DOUBLE) AS popularidad,
       TRY_CAST(CAST(doc -> '$.revenue' AS VARCHAR) AS DOUBLE) AS recaudacion,
       TRY_CAST(CAST(doc -> '$.budget' AS VARCHAR) AS DOUBLE) AS presupuesto,
       CASE WHEN json_type(doc, '$.runtime') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.runtime' AS INTEGER) END AS duracion
FROM response_documents
WHERE feed = 'detail' AND usable
