-- Each vehicle's next stop in its latest poll.
-- uses: raw_arrivals, stg_stoppoints
SELECT vehicleId AS vehicle_id, timestamp AS seen_at, lineId AS line_id, naptanId AS naptan_id,
       expectedArrival AS expected_arrival, common_name, latitude, longitude
FROM raw_arrivals LEFT JOIN stg_stoppoints AS s ON s.naptan_id = naptanId
WHERE timestamp IS NOT NULL AND expectedArrival IS NOT NULL AND vehicleId <> '' AND naptanId <> ''
  AND operationType IS DISTINCT FROM 2
QUALIFY row_number() OVER (
    PARTITION BY vehicleId ORDER BY timestamp DESC, expectedArrival, naptanId, lineId NULLS FIRST) = 1
