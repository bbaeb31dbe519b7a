-- The most journeys of a line under way at the start of one.
-- uses: vehicle_journeys
WITH starts AS (
    SELECT *, (SELECT count(*) FROM vehicle_journeys AS other
               WHERE other.line_id = own.line_id AND own.started_at BETWEEN other.started_at AND other.ended_at) AS n
    FROM vehicle_journeys AS own
)
SELECT line_id, started_at::DATE AS service_day, count(*) AS n_journeys, count(DISTINCT vehicle_id) AS n_vehicles,
       max(n) AS peak_journeys, first(started_at ORDER BY n DESC, started_at) AS peak_at
FROM starts GROUP BY ALL
