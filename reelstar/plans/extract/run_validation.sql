-- uses: response_documents
SELECT run_ts,
       count(request_key) AS pages,
       count(*) FILTER (NOT answered) AS bad_pages,
       CASE WHEN max(landed_ts) IS NULL THEN 'unfinished'
            WHEN bad_pages > 0 THEN 'bad_page'
            ELSE 'valid' END AS verdict
FROM feed_runs
FULL JOIN (
    SELECT run_ts, request_key, bool_or(usable) AS answered
    FROM response_documents
    WHERE feed = 'listing'
    GROUP BY ALL
) USING (run_ts)
GROUP BY run_ts
