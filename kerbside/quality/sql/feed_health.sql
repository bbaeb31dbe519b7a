-- Requests per feed and hour, by what their body was.
-- uses: raw_responses
WITH bodies AS (
    SELECT *, json_type(try_cast(body AS JSON)) AS kind, json_array_length(try_cast(body AS JSON)) AS n
    FROM raw_responses
)
SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_requests,
       count(DISTINCT poll_id) AS n_polls,
       count(*) FILTER (body IS NULL) AS n_failed,
       count(*) FILTER (body IS NOT NULL AND kind IS NULL) AS n_unparsable,
       count(*) FILTER (kind <> 'ARRAY') AS n_not_array,
       count(*) FILTER (kind = 'ARRAY' AND n = 0) AS n_empty,
       count(*) FILTER (n > 0) AS n_filled,
       count(*) FILTER (status_code <> 200) AS n_bad_code,
       coalesce(sum(n), 0)::BIGINT AS n_elements
FROM bodies GROUP BY ALL
