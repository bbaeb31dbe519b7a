-- One row per line object and status object. A lone object counts as an array of one.
-- uses: response_elements
WITH line_objects AS (
    SELECT poll_id, response_id, pos, element FROM response_elements WHERE feed = 'status'
    UNION ALL
    SELECT poll_id, response_id, 0, try_cast(body AS JSON) FROM feed_responses WHERE feed = 'status'
), statuses AS (
    SELECT *, unnest(element -> '$.lineStatuses[*]') AS status,
           generate_subscripts(element -> '$.lineStatuses[*]', 1) AS status_no
    FROM line_objects
    WHERE json_type(element) = 'OBJECT'
)
SELECT
    poll_id, response_id, pos AS line_pos, (status_no - 1)::INT AS status_pos,
    element ->> '$.id' AS id,
    element ->> '$.name' AS name,
    element ->> '$.modeName' AS modeName,
    try_cast(trunc(try_cast(status ->> '$.statusSeverity' AS DOUBLE)) AS BIGINT) AS statusSeverity,
    status ->> '$.statusSeverityDescription' AS statusSeverityDescription,
    status ->> '$.reason' AS reason,
    element ->> '$.created' AS created
FROM statuses
WHERE json_type(status) = 'OBJECT'
