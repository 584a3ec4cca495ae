-- Each distinct response, with doc set if it succeeded with a JSON object.
SELECT *,
       coalesce(CASE feed
                    WHEN 'listing' THEN json_type(doc, '$.results') = 'ARRAY'
                    WHEN 'detail' THEN doc IS NOT NULL
                    ELSE json_type(doc, '$.birthday') IS NOT NULL
                END, false) AS usable
FROM (
    SELECT *,
           CASE WHEN status = 200 AND json_valid(body) THEN
               CASE WHEN json_type(body) = 'OBJECT' THEN body END
           END AS doc
    FROM (
        SELECT 'listing' AS feed, * FROM raw_listing
        UNION SELECT 'detail', * FROM raw_detail
        UNION SELECT 'person', * FROM raw_person
    )
)
