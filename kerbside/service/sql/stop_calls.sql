-- The predictions whose last reading stood and expected the bus within 300 seconds.
-- uses: readings
SELECT z.id AS call_id, z.vehicleId AS vehicle_id, z.lineId AS line_id, z.naptanId AS naptan_id,
       coalesce(z.direction, '') AS direction, coalesce(z.tripId, '') AS journey_no,
       date_trunc('second', z.expectedArrival) AS arrived_at, a.timestamp AS first_seen_at,
       date_sub('second', date_trunc('second', a.expectedArrival), arrived_at) AS delay_seconds, z.n_readings
FROM readings AS z JOIN readings AS a ON a.id = z.id AND a.reading_no = 1
WHERE z.reading_no = z.n_readings AND z.operationType IS DISTINCT FROM 2
  AND z.expectedArrival <= z.timestamp + INTERVAL 300 SECOND
