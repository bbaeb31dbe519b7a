-- Pairs of line and stop that are listed, served or both.
-- uses: project_stops, served_stops
WITH listed AS (
    SELECT DISTINCT line_id, naptanId AS naptan_id, true AS is_listed
    FROM project_stops WHERE line_id <> '' AND naptanId <> ''
)
SELECT line_id, naptan_id, coalesce(is_listed, false) AS is_listed, coalesce(num_arrivals, 0) AS num_arrivals,
       last_expected
FROM listed FULL JOIN served_stops USING (line_id, naptan_id)
