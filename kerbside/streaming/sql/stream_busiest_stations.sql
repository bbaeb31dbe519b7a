-- The ten stations with the most predictions in each sliding hour.
-- uses: raw_arrivals
WITH windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           stationName AS station_name, id
    FROM raw_arrivals WHERE id IS NOT NULL AND timestamp IS NOT NULL AND stationName <> ''
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT id) DESC, station_name))::INT AS place,
       station_name, count(DISTINCT id) AS num_arrivals
FROM windowed GROUP BY window_start, station_name QUALIFY place <= 10
