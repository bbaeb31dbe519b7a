-- Predictions with 0 for a missing number and '' for missing text.
-- uses: conform_columns
SELECT
    poll_id, response_id, pos, id,
    coalesce(operationType, 0) AS operationType,
    coalesce(vehicleId, '') AS vehicleId,
    coalesce(naptanId, '') AS naptanId,
    coalesce(stationName, '') AS stationName,
    coalesce(lineId, '') AS lineId,
    coalesce(lineName, '') AS lineName,
    coalesce(platformName, '') AS platformName,
    coalesce(direction, '') AS direction,
    coalesce(bearing, '') AS bearing,
    coalesce(tripId, '') AS tripId,
    coalesce(baseVersion, '') AS baseVersion,
    coalesce(destinationNaptanId, '') AS destinationNaptanId,
    coalesce(destinationName, '') AS destinationName,
    coalesce(timestamp, '') AS timestamp,
    coalesce(timeToStation, 0) AS timeToStation,
    coalesce(currentLocation, '') AS currentLocation,
    coalesce(towards, '') AS towards,
    coalesce(expectedArrival, '') AS expectedArrival,
    coalesce(timeToLive, '') AS timeToLive,
    coalesce(modeName, '') AS modeName,
    coalesce(timing_source, '') AS timing_source,
    coalesce(timing_insert, '') AS timing_insert,
    coalesce(timing_read, '') AS timing_read,
    coalesce(timing_sent, '') AS timing_sent,
    coalesce(timing_received, '') AS timing_received
FROM conform_columns
