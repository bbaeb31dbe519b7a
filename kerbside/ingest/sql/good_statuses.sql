-- The good records of the topic, typed, and where each came from.
-- uses: checked_records
SELECT
    struct_pack(origin, landed_at, file_path, line_no, partition_id, message_offset) AS source,
    record ->> '$.id' AS id,
    record ->> '$.name' AS name,
    record ->> '$.modeName' AS modeName,
    try_cast(record ->> '$.statusSeverity' AS BIGINT) AS statusSeverity,
    record ->> '$.statusSeverityDescription' AS statusSeverityDescription,
    record ->> '$.reason' AS reason,
    make_timestamp(epoch_us(try_cast(record ->> '$.created' AS TIMESTAMPTZ))) AS created
FROM checked_records
WHERE topic = 'line-status' AND problem IS NULL
