-- The last readings of predictions that are no calls.
-- uses: readings, stop_calls
SELECT id AS prediction_id, lineId AS line_id, vehicleId AS vehicle_id, naptanId AS naptan_id,
       timestamp AS last_seen_at, expectedArrival AS expected_arrival,
       CASE WHEN operationType = 2 THEN 'withdrawn'
            WHEN timestamp >= (SELECT max(timestamp) FROM readings) - INTERVAL 400 SECOND THEN 'pending'
            ELSE 'vanished' END AS outcome
FROM readings
WHERE reading_no = n_readings AND id NOT IN (SELECT call_id FROM stop_calls)
