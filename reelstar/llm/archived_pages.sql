WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
       -- Every five hex digits make four digits of base32.
       array_to_string(list_transform(range(32), lambda place: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
           1 + ((('0x' || substr(digest, 1 + place // 4 * 5, 5))::BIGINT >> (15 - place % 4 * 5)) & 31), 1
       )), '') AS payload_digest,
       if(page_id IS NOT DISTINCT FROM original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
