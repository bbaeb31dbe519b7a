-- The good records of the topic, typed, and where each came from.
-- uses: checked_records
SELECT
    struct_pack(origin, landed_at, file_path, line_no, partition_id, message_offset) AS source,
    record ->> '$.naptanId' AS naptanId,
    record ->> '$.commonName' AS commonName,
    try_cast(record ->> '$.lat' AS DOUBLE) AS lat,
    try_cast(record ->> '$.lon' AS DOUBLE) AS lon,
    record ->> '$.placeType' AS placeType
FROM checked_records
WHERE topic = 'stoppoints' AND problem IS NULL
