-- One row per prediction object, with NULL for what was not sent.
-- uses: response_elements
SELECT
    poll_id, response_id, pos,
    element ->> '$.id' AS id,
    try_cast(trunc(try_cast(element ->> '$.operationType' AS DOUBLE)) AS BIGINT) AS operationType,
    element ->> '$.vehicleId' AS vehicleId,
    element ->> '$.naptanId' AS naptanId,
    element ->> '$.stationName' AS stationName,
    element ->> '$.lineId' AS lineId,
    element ->> '$.lineName' AS lineName,
    element ->> '$.platformName' AS platformName,
    element ->> '$.direction' AS direction,
    element ->> '$.bearing' AS bearing,
    element ->> '$.tripId' AS tripId,
    element ->> '$.baseVersion' AS baseVersion,
    element ->> '$.destinationNaptanId' AS destinationNaptanId,
    element ->> '$.destinationName' AS destinationName,
    element ->> '$.timestamp' AS timestamp,
    try_cast(trunc(try_cast(element ->> '$.timeToStation' AS DOUBLE)) AS BIGINT) AS timeToStation,
    element ->> '$.currentLocation' AS currentLocation,
    element ->> '$.towards' AS towards,
    element ->> '$.expectedArrival' AS expectedArrival,
    element ->> '$.timeToLive' AS timeToLive,
    element ->> '$.modeName' AS modeName,
    element ->> '$.timing.source' AS timing_source,
    element ->> '$.timing.insert' AS timing_insert,
    element ->> '$.timing.read' AS timing_read,
    element ->> '$.timing.sent' AS timing_sent,
    element ->> '$.timing.received' AS timing_received
FROM response_elements
WHERE feed = 'arrivals' AND json_type(element) = 'OBJECT'
