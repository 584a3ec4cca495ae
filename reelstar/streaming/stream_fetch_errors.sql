-- uses: response_documents
SELECT feed, time_bucket(INTERVAL 10 MINUTE, fetched_ts) AS window_start, count(*) AS responses,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failed, count(*) FILTER (status = 429) AS throttled
FROM response_documents
GROUP BY ALL
