-- The records of the status topic.
-- uses: default_reason
SELECT * EXCLUDE (poll_id) FROM default_reason
