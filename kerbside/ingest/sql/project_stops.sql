-- Every stop object of the stop responses that succeeded.
-- uses: response_elements
SELECT
    poll_id, line_id, request_seq, response_id, pos,
    element ->> '$.naptanId' AS naptanId,
    element ->> '$.commonName' AS commonName,
    try_cast(element ->> '$.lat' AS DOUBLE) AS lat,
    try_cast(element ->> '$.lon' AS DOUBLE) AS lon,
    element ->> '$.placeType' AS placeType
FROM response_elements
WHERE feed = 'stops' AND status_code = 200 AND json_type(element) = 'OBJECT'
