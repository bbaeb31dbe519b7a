-- The first mention of each stop in each poll.
-- uses: project_stops
SELECT poll_id, naptanId, commonName, lat, lon, placeType
FROM project_stops
QUALIFY row_number() OVER (PARTITION BY poll_id, naptanId ORDER BY request_seq, response_id, pos) = 1
