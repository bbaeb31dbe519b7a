-- Mean waits at four grains.
-- uses: stg_arrivals
SELECT CASE grouping(line_id, direction, hour_of_day)
           WHEN 0 THEN 'hour' WHEN 1 THEN 'direction' WHEN 3 THEN 'line' ELSE 'all' END AS grain,
       line_id, direction, hour_of_day, count(*) AS num_arrivals, avg(time_to_station) AS avg_seconds,
       avg(date_sub('minute', timing_source, expected_arrival)) AS avg_minutes
FROM (SELECT *, hour(trip_timestamp)::INT AS hour_of_day FROM stg_arrivals)
GROUP BY ROLLUP (line_id, direction, hour_of_day) HAVING count(*) > 0
