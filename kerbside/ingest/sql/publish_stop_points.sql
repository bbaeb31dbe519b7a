-- The records of the stops topic.
-- uses: first_seen_stops
SELECT * FROM first_seen_stops
