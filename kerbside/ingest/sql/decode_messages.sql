-- Each arrivals message as a record with times as text, or all NULL if it cannot be read.
WITH parsed AS (
    SELECT DISTINCT partition_id, message_offset, try_cast(payload AS JSON) AS document
    FROM topic_messages WHERE topic = 'arrivals'
), readable AS (
    SELECT *, CASE WHEN json_type(document) = 'OBJECT'
                    AND coalesce(json_type(document, '$.operationType'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
                    AND coalesce(json_type(document, '$.timeToStation'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
                   THEN document END AS record
    FROM parsed
)
SELECT
    partition_id, message_offset, record IS NOT NULL AS decoded,
    record ->> '$.id' AS id,
    try_cast(record ->> '$.operationType' AS BIGINT) AS operationType,
    record ->> '$.vehicleId' AS vehicleId,
    record ->> '$.naptanId' AS naptanId,
    record ->> '$.stationName' AS stationName,
    record ->> '$.lineId' AS lineId,
    record ->> '$.lineName' AS lineName,
    record ->> '$.platformName' AS platformName,
    record ->> '$.direction' AS direction,
    record ->> '$.bearing' AS bearing,
    record ->> '$.tripId' AS tripId,
    record ->> '$.baseVersion' AS baseVersion,
    record ->> '$.destinationNaptanId' AS destinationNaptanId,
    record ->> '$.destinationName' AS destinationName,
    record ->> '$.timestamp' AS timestamp,
    try_cast(record ->> '$.timeToStation' AS BIGINT) AS timeToStation,
    record ->> '$.currentLocation' AS currentLocation,
    record ->> '$.towards' AS towards,
    record ->> '$.expectedArrival' AS expectedArrival,
    record ->> '$.timeToLive' AS timeToLive,
    record ->> '$.modeName' AS modeName,
    record ->> '$.timing_source' AS timing_source,
    record ->> '$.timing_insert' AS timing_insert,
    record ->> '$.timing_read' AS timing_read,
    record ->> '$.timing_sent' AS timing_sent,
    record ->> '$.timing_received' AS timing_received
FROM readable
