-- Each non-empty message of the three topics once, on one line.
SELECT topic, partition_id, translate(payload, chr(13) || chr(10), '  ') AS line_text
FROM (SELECT DISTINCT topic, partition_id, message_offset, payload FROM topic_messages)
WHERE topic IN ('arrivals', 'line-status', 'stoppoints') AND payload <> ''
