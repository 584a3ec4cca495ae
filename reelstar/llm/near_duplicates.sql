WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, * FROM worded
), placed AS (
    SELECT text_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM numbered
), shingles AS MATERIALIZED (
    SELECT DISTINCT text_no, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(1, n_words - 4)
), sized AS (
    SELECT text_no, doc_id, count(shingle) AS size FROM numbered LEFT JOIN shingles USING (text_no) GROUP BY ALL
), shared AS (
    SELECT one.text_no AS one_no, other.text_no AS other_no, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS neighbour
    FROM shared JOIN sized one ON one.text_no = one_no JOIN sized other ON other.text_no = other_no
    WHERE 100 * common >= 75 * (one.size + other.size - common)
), reached AS (
    SELECT doc_id, doc_id AS target FROM sized
    UNION
    SELECT links.doc_id, reached.target FROM links JOIN reached ON links.neighbour = reached.doc_id
)
SELECT doc_id, size AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sized LEFT JOIN (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
