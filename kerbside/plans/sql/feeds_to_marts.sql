-- The fact over the published records alone, without those whose times cannot be read.
-- uses: publish_arrivals, publish_line_status
WITH loaded_arrivals AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(try_cast(timestamp AS TIMESTAMPTZ))) AS timestamp,
        make_timestamp(epoch_us(try_cast(expectedArrival AS TIMESTAMPTZ))) AS expectedArrival,
        make_timestamp(epoch_us(try_cast(timeToLive AS TIMESTAMPTZ))) AS timeToLive,
        make_timestamp(epoch_us(try_cast(timing_source AS TIMESTAMPTZ))) AS timing_source,
        make_timestamp(epoch_us(try_cast(timing_insert AS TIMESTAMPTZ))) AS timing_insert,
        make_timestamp(epoch_us(try_cast(timing_read AS TIMESTAMPTZ))) AS timing_read,
        make_timestamp(epoch_us(try_cast(timing_sent AS TIMESTAMPTZ))) AS timing_sent,
        make_timestamp(epoch_us(try_cast(timing_received AS TIMESTAMPTZ))) AS timing_received
    )
    FROM publish_arrivals
    WHERE list_bool_and([text = '' OR try_cast(text AS TIMESTAMPTZ) IS NOT NULL FOR text IN [
        timestamp, expectedArrival, timeToLive,
        timing_source, timing_insert, timing_read, timing_sent, timing_received]])
), loaded_statuses AS (
    SELECT * REPLACE (make_timestamp(epoch_us(try_cast(created AS TIMESTAMPTZ))) AS created)
    FROM publish_line_status
    WHERE coalesce(created, '') = '' OR try_cast(created AS TIMESTAMPTZ) IS NOT NULL
), arrivals AS (
    SELECT
        id AS trip_id, operationType AS operation_type, vehicleId AS vehicle_id, naptanId AS naptan_id,
        stationName AS station_name, lineId AS line_id, lineName AS line_name,
        coalesce(platformName, 'other') AS platform_name, direction, bearing, baseVersion AS base_version,
        destinationNaptanId AS destination_naptanid, destinationName AS destination_name,
        timestamp AS trip_timestamp, timeToStation AS time_to_station, currentLocation AS current_location,
        towards, expectedArrival AS expected_arrival, timeToLive AS time_to_live, modeName AS mode_name,
        timing_source, timing_insert, timing_read, timing_sent, timing_received
    FROM loaded_arrivals
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        timing_read NULLS FIRST, operationType NULLS FIRST, vehicleId NULLS FIRST, naptanId NULLS FIRST,
        stationName NULLS FIRST, lineId NULLS FIRST, lineName NULLS FIRST, platformName NULLS FIRST,
        direction NULLS FIRST, bearing NULLS FIRST, tripId NULLS FIRST, baseVersion NULLS FIRST,
        destinationNaptanId NULLS FIRST, destinationName NULLS FIRST, timestamp NULLS FIRST,
        timeToStation NULLS FIRST, currentLocation NULLS FIRST, towards NULLS FIRST, expectedArrival NULLS FIRST,
        timeToLive NULLS FIRST, modeName NULLS FIRST, timing_source NULLS FIRST, timing_insert NULLS FIRST,
        timing_sent NULLS FIRST, timing_received NULLS FIRST
    ) = 1
), statuses AS (
    SELECT id AS line_id, name AS line_name, modeName AS mode_name, statusSeverity AS status_severity,
           statusSeverityDescription AS severity_description, reason, created AS created_at
    FROM loaded_statuses
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        created DESC NULLS LAST, statusSeverity NULLS LAST,
        name NULLS FIRST, modeName NULLS FIRST, statusSeverityDescription NULLS FIRST, reason NULLS FIRST
    ) = 1
)
SELECT trip_id, operation_type, vehicle_id, station_name, platform_name, direction, destination_name, bearing,
       timing_source, expected_arrival, time_to_station, status_severity, severity_description, reason, created_at
FROM arrivals JOIN statuses USING (line_id)
