-- The staged arrivals over the history and all good landed lines.
-- uses: load_arrivals_history
SELECT
    id AS trip_id, operationType AS operation_type, vehicleId AS vehicle_id, naptanId AS naptan_id,
    stationName AS station_name, lineId AS line_id, lineName AS line_name,
    coalesce(platformName, 'other') AS platform_name, direction, bearing, baseVersion AS base_version,
    destinationNaptanId AS destination_naptanid, destinationName AS destination_name,
    timestamp AS trip_timestamp, timeToStation AS time_to_station, currentLocation AS current_location,
    towards, expectedArrival AS expected_arrival, timeToLive AS time_to_live, modeName AS mode_name,
    timing_source, timing_insert, timing_read, timing_sent, timing_received
FROM load_arrivals_history
QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    timing_read NULLS FIRST, operationType NULLS FIRST, vehicleId NULLS FIRST, naptanId NULLS FIRST,
    stationName NULLS FIRST, lineId NULLS FIRST, lineName NULLS FIRST, platformName NULLS FIRST,
    direction NULLS FIRST, bearing NULLS FIRST, tripId NULLS FIRST, baseVersion NULLS FIRST,
    destinationNaptanId NULLS FIRST, destinationName NULLS FIRST, timestamp NULLS FIRST,
    timeToStation NULLS FIRST, currentLocation NULLS FIRST, towards NULLS FIRST, expectedArrival NULLS FIRST,
    timeToLive NULLS FIRST, modeName NULLS FIRST, timing_source NULLS FIRST, timing_insert NULLS FIRST,
    timing_sent NULLS FIRST, timing_received NULLS FIRST
) = 1
