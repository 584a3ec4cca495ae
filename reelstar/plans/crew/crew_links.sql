-- Each collaboration, once from either end.
-- uses: latest_credits
SELECT DISTINCT unnest([d.id, m.id]) AS person_id, unnest([m.id, d.id]) AS other_id
FROM latest_credits d JOIN latest_credits m USING (id_pelicula)
WHERE d.directs AND d.id <> m.id
