-- uses: response_documents
WITH objects AS (
    SELECT * FROM response_documents WHERE doc IS NOT NULL
), members AS (
    SELECT feed, response_id, e.key AS field, arg_max(e.type, e.id) AS kind
    FROM objects, json_each(objects.doc) e
    GROUP BY ALL
)
SELECT feed, run_ts, field,
       count(*) FILTER (kind IS NULL) AS n_absent,
       count(*) FILTER (kind = 'NULL') AS n_null,
       count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
       count(*) FILTER (kind = 'VARCHAR') AS n_text,
       count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS n_other
FROM objects
JOIN (SELECT DISTINCT feed, field FROM members) USING (feed)
LEFT JOIN members USING (feed, response_id, field)
GROUP BY ALL
