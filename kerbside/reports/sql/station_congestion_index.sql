-- Each station's hourly arrivals over their mean.
-- uses: fct_arrivals
SELECT station_name, date_trunc('hour', expected_arrival) AS hour_start, count(*) AS num_arrivals,
       count(DISTINCT nullif(vehicle_id, '')) AS n_vehicles,
       count(*) / avg(count(*)) OVER (PARTITION BY station_name) AS congestion_index
FROM fct_arrivals WHERE expected_arrival IS NOT NULL AND station_name <> ''
GROUP BY station_name, hour_start
