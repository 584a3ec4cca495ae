-- uses: crew_links
WITH RECURSIVE labelled(person_id, network_id) USING KEY (person_id) AS (
    SELECT DISTINCT person_id, person_id FROM crew_links
    UNION ALL
    SELECT l.other_id, min(changed.network_id)
    FROM labelled changed
    JOIN crew_links l ON l.person_id = changed.person_id
    JOIN recurring.labelled known ON known.person_id = l.other_id AND known.network_id > changed.network_id
    GROUP BY l.other_id
)
SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size FROM labelled
