-- The ten predictions with the longest time to their station.
-- uses: fct_arrivals
SELECT trip_id, avg(time_to_station) AS avg_time_to_station_seconds,
       avg(date_sub('minute', timing_source, expected_arrival)) AS avg_time_to_station
FROM fct_arrivals GROUP BY ALL
ORDER BY avg_time_to_station_seconds DESC NULLS LAST, trip_id NULLS FIRST LIMIT 10
