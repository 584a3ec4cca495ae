-- uses: response_documents
SELECT feed, run_ts, request_key, response_id, fetched_ts, status, body, usable, landed - 1 AS dropped
FROM response_documents
JOIN (
    SELECT feed, run_ts, request_key, count(*) AS landed
    FROM (
        SELECT 'listing' AS feed, * FROM raw_listing
        UNION ALL SELECT 'detail', * FROM raw_detail
        UNION ALL SELECT 'person', * FROM raw_person
    )
    GROUP BY ALL
) USING (feed, run_ts, request_key)
QUALIFY row_number() OVER (PARTITION BY feed, run_ts, request_key
                           ORDER BY usable DESC, fetched_ts DESC, response_id DESC) = 1
