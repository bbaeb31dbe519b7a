-- Deliveries and distinct offsets per topic partition.
SELECT topic, partition_id, min(message_offset) AS first_offset, max(message_offset) AS last_offset,
       count(DISTINCT message_offset) AS n_messages, count(*) - n_messages AS n_redeliveries,
       count(DISTINCT message_offset) FILTER (coalesce(payload, '') = '') AS n_empty,
       last_offset - first_offset + 1 - n_messages AS n_missing
FROM topic_messages GROUP BY topic, partition_id
