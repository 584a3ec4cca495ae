SELECT feed, run_ts, count(*) AS responses, CAST(sum(deliveries - 1) AS BIGINT) AS copies,
       count(DISTINCT request_key) AS requests,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
       count(DISTINCT request_key) - count(DISTINCT request_key) FILTER (status = 200) AS unanswered,
       CAST(coalesce(sum(strlen(body)), 0) AS BIGINT) AS body_bytes,
       min(fetched_ts) AS first_ts, max(fetched_ts) AS last_ts
FROM (
    SELECT 'listing' AS feed, *, count(*) AS deliveries FROM raw_listing GROUP BY ALL
    UNION ALL SELECT 'detail', *, count(*) FROM raw_detail GROUP BY ALL
    UNION ALL SELECT 'person', *, count(*) FROM raw_person GROUP BY ALL
)
GROUP BY feed, run_ts
