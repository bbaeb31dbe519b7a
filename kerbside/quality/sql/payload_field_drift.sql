-- The top-level fields of all array elements that are objects, by JSON type.
-- uses: response_elements
WITH objects AS (
    SELECT feed, fetched_at, element, count(*) OVER (PARTITION BY feed) AS n_objects
    FROM response_elements WHERE json_type(element) = 'OBJECT'
), fields AS (
    SELECT feed, fetched_at, n_objects, unnest(json_keys(element)) AS field_name,
           unnest(json_type(element, '$.*')) AS kind
    FROM objects
)
SELECT feed, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_values, count(*) / max(n_objects) AS share,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields GROUP BY ALL
