-- uses: response_documents
WITH objects AS (
    SELECT feed, run_ts, unnest(if(feed = 'listing', doc -> '$.results[*]', [CAST(doc AS JSON)])) AS object
    FROM response_documents WHERE usable
), fields AS (
    SELECT *, unnest(CASE feed
                         WHEN 'listing' THEN ['id', 'title', 'release_date', 'vote_average']
                         WHEN 'detail' THEN ['popularity', 'budget', 'revenue', 'vote_count', 'vote_average', 'runtime',
                                             'director_id', 'director_name', 'language_name']
                         ELSE ['birthday', 'place_of_birth'] END) AS field
    FROM objects
), paths AS (
    SELECT *, CASE WHEN field = 'language_name' THEN '$.spoken_languages[0].name'
                   WHEN field LIKE 'director%' THEN '$.credits.crew[' || (list_position(
                       [member ->> '$.job' FOR member IN json_extract(object, '$.credits.crew[*]')], 'Director'
                   ) - 1) || '].' || split_part(field, '_', 2)
                   ELSE '$.' || field END AS path
    FROM fields
), cells AS (
    SELECT *, nullif(json_type(object, path), 'NULL') AS kind, object ->> path AS content
    FROM paths
)
SELECT feed, run_ts, field, count(kind) AS sent,
       count(kind) FILTER (NOT CASE
           WHEN field IN ('id', 'director_id') THEN kind LIKE '%BIGINT' AND TRY_CAST(content AS BIGINT) IS NOT NULL
           WHEN field IN ('vote_count', 'runtime')
               THEN kind LIKE '%BIGINT' AND TRY_CAST(content AS INTEGER) IS NOT NULL
           WHEN field IN ('title', 'place_of_birth', 'director_name', 'language_name') THEN kind = 'VARCHAR'
           WHEN field = 'release_date' THEN kind = 'VARCHAR' AND regexp_matches(content, '^[0-9]{4}')
           WHEN field = 'birthday' THEN regexp_full_match(content, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                        AND content >= '0001' AND TRY_CAST(content AS DATE) IS NOT NULL
           ELSE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') END) AS unreadable
FROM cells
GROUP BY ALL
