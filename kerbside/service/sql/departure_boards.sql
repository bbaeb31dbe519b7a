-- Each stop's next three buses at every quarter hour.
-- uses: readings
WITH latest AS (
    SELECT *
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, timestamp + INTERVAL 300 SECOND) AS board_at FROM readings)
    WHERE timestamp > board_at - INTERVAL 300 SECOND AND timestamp <= board_at
    QUALIFY row_number() OVER (PARTITION BY id, board_at ORDER BY timestamp DESC) = 1
)
SELECT board_at, naptanId AS naptan_id,
       (row_number() OVER (PARTITION BY board_at, naptanId ORDER BY expectedArrival, id))::INT AS board_place,
       id AS prediction_id, lineId AS line_id, destinationName AS destination_name,
       expectedArrival AS expected_arrival
FROM latest
WHERE operationType IS DISTINCT FROM 2 AND expectedArrival >= board_at
QUALIFY board_place <= 3
