-- The objects of the topic, typed, with NULL in the fields that do not convert, and where each came from.
-- uses: checked_records
SELECT
    struct_pack(origin, landed_at, file_path, line_no, partition_id, message_offset) AS source,
    failed_fields,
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
    make_timestamp(epoch_us(try_cast(record ->> '$.timestamp' AS TIMESTAMPTZ))) AS timestamp,
    try_cast(record ->> '$.timeToStation' AS BIGINT) AS timeToStation,
    record ->> '$.currentLocation' AS currentLocation,
    record ->> '$.towards' AS towards,
    make_timestamp(epoch_us(try_cast(record ->> '$.expectedArrival' AS TIMESTAMPTZ))) AS expectedArrival,
    make_timestamp(epoch_us(try_cast(record ->> '$.timeToLive' AS TIMESTAMPTZ))) AS timeToLive,
    record ->> '$.modeName' AS modeName,
    make_timestamp(epoch_us(try_cast(record ->> '$.timing_source' AS TIMESTAMPTZ))) AS timing_source,
    make_timestamp(epoch_us(try_cast(record ->> '$.timing_insert' AS TIMESTAMPTZ))) AS timing_insert,
    make_timestamp(epoch_us(try_cast(record ->> '$.timing_read' AS TIMESTAMPTZ))) AS timing_read,
    make_timestamp(epoch_us(try_cast(record ->> '$.timing_sent' AS TIMESTAMPTZ))) AS timing_sent,
    make_timestamp(epoch_us(try_cast(record ->> '$.timing_received' AS TIMESTAMPTZ))) AS timing_received
FROM (SELECT * REPLACE (if(problem IS NULL, record, json_merge_patch(
          record, '{"' || replace(failed_fields, ',', '": null, "') || '": null}')) AS record)
      FROM checked_records
      WHERE topic = 'arrivals' AND problem IS DISTINCT FROM 'not_object')
