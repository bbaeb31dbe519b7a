-- The records of the arrivals topic.
-- uses: fill_defaults
SELECT * EXCLUDE (poll_id) FROM fill_defaults
