-- uses: crew_links
WITH RECURSIVE reached(person_id, hops, via_id) USING KEY (person_id) AS (
    (SELECT person_id, 0, CAST(NULL AS BIGINT) FROM crew_links
     GROUP BY person_id ORDER BY count(*) DESC, person_id LIMIT 1)
    UNION ALL
    SELECT l.other_id, min(frontier.hops) + 1, min(l.person_id)
    FROM reached frontier
    JOIN crew_links l ON l.person_id = frontier.person_id
    ANTI JOIN recurring.reached known ON known.person_id = l.other_id
    GROUP BY l.other_id
)
SELECT * FROM (SELECT DISTINCT person_id FROM crew_links) LEFT JOIN reached USING (person_id)
