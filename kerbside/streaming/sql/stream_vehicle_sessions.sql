-- Each vehicle's rows, split at silences of more than 900 seconds.
-- uses: raw_arrivals
WITH marked AS (
    SELECT vehicleId, timestamp, timeToStation,
           timestamp > lag(timestamp) OVER (PARTITION BY vehicleId ORDER BY timestamp) + INTERVAL 900 SECOND AS is_new
    FROM raw_arrivals WHERE timestamp IS NOT NULL AND vehicleId <> ''
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY vehicleId ORDER BY timestamp) AS session_no FROM marked
)
SELECT vehicleId AS vehicle_id, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS n_rows,
       max(timeToStation) AS max_wait_seconds
FROM numbered GROUP BY vehicleId, session_no
