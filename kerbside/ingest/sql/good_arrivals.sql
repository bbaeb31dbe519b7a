-- The good records of the topic, typed, and where each came from.
-- uses: typed_arrivals
SELECT * EXCLUDE (failed_fields) FROM typed_arrivals WHERE failed_fields IS NULL
