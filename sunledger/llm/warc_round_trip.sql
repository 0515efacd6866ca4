WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
holders AS (SELECT *, max(page_id) OVER (PARTITION BY payload) AS holder FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < holder, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', holder, NULL) AS refers_to
FROM holders
