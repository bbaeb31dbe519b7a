-- Every landed line and every distinct message, with its parsed record and what is wrong with it, if anything.
-- uses: landed_lines
WITH typed_fields (topic, place, field_name, kind) AS (
    VALUES
        ('arrivals', 2, 'operationType', 'integer'),
        ('arrivals', 15, 'timestamp', 'time'),
        ('arrivals', 16, 'timeToStation', 'integer'),
        ('arrivals', 19, 'expectedArrival', 'time'),
        ('arrivals', 20, 'timeToLive', 'time'),
        ('arrivals', 22, 'timing_source', 'time'),
        ('arrivals', 23, 'timing_insert', 'time'),
        ('arrivals', 24, 'timing_read', 'time'),
        ('arrivals', 25, 'timing_sent', 'time'),
        ('arrivals', 26, 'timing_received', 'time'),
        ('line-status', 4, 'statusSeverity', 'integer'),
        ('line-status', 7, 'created', 'time'),
        ('stoppoints', 3, 'lat', 'number'),
        ('stoppoints', 4, 'lon', 'number')
), parsed AS (
    SELECT *, try_cast(line_text AS JSON) AS record
    FROM (SELECT 'file' AS origin, * FROM landed_lines
          UNION ALL BY NAME
          SELECT DISTINCT 'topic' AS origin, topic, partition_id, message_offset, payload AS line_text
          FROM topic_messages)
), sent AS (
    SELECT DISTINCT topic, line_text, place, field_name, kind,
           json_type(record, '$.' || field_name) AS sent_type, record ->> ('$.' || field_name) AS text
    FROM parsed JOIN typed_fields USING (topic)
), failures AS (
    SELECT topic, line_text, arg_min(field_name, place) AS field_name,
           string_agg(field_name, ',' ORDER BY place) AS failed_fields
    FROM sent
    WHERE text IS NOT NULL AND NOT CASE kind
        WHEN 'integer' THEN sent_type IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN 'number' THEN sent_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        ELSE text = '' OR (try_cast(text AS TIMESTAMP) IS NOT NULL AND regexp_full_match(
            text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?'))
    END
    GROUP BY topic, line_text
)
SELECT parsed.*, field_name, failed_fields,
       CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN field_name IS NOT NULL THEN 'bad_value' END AS problem
FROM parsed LEFT JOIN failures USING (topic, line_text)
