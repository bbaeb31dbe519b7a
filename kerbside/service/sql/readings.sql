-- One usable row per prediction and poll, numbered in time order.
-- uses: raw_arrivals
SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp) AS reading_no,
       count(*) OVER (PARTITION BY id) AS n_readings
FROM (
    SELECT * FROM raw_arrivals
    WHERE id IS NOT NULL AND timestamp IS NOT NULL AND expectedArrival IS NOT NULL
      AND vehicleId <> '' AND lineId <> '' AND naptanId <> ''
    QUALIFY row_number() OVER (PARTITION BY id, timestamp ORDER BY
        expectedArrival, operationType NULLS FIRST, vehicleId, lineId, naptanId, direction NULLS FIRST,
        tripId NULLS FIRST, timeToStation NULLS FIRST, destinationName NULLS FIRST) = 1
)
