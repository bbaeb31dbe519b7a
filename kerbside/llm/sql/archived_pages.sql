-- Each page's payload, and the earlier page that it revisits if they have the same one of at least 100 bytes.
SELECT page_id, payload_bytes, payload_digest, if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to, NULL::VARCHAR AS problem
FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
             if(strlen(payload) >= 100, min(page_id) OVER (PARTITION BY payload), page_id) AS original
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
