-- Each prediction's first reading that is at least 180 seconds later than its first.
-- uses: readings
SELECT r.id AS prediction_id, r.lineId AS line_id, r.naptanId AS naptan_id, r.timestamp AS alerted_at,
       a.expectedArrival AS first_expected, r.expectedArrival AS expected_arrival
FROM readings AS r JOIN readings AS a ON a.id = r.id AND a.reading_no = 1
WHERE r.expectedArrival >= a.expectedArrival + INTERVAL 180 SECOND
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY r.timestamp) = 1
