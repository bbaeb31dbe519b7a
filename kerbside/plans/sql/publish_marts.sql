-- The size of each published model.
-- uses: stg_arrivals, stg_line_status, stg_stoppoints, fct_arrivals, dim_lines
-- uses: dim_stoppoints, busiest_stations, active_stops, time_to_station, line_delays
SELECT 'stg_arrivals' AS model, 'view' AS stored_as, count(*) AS n_rows, 25 AS n_columns FROM stg_arrivals
UNION ALL SELECT 'stg_line_status', 'view', count(*), 7 FROM stg_line_status
UNION ALL SELECT 'stg_stoppoints', 'view', count(*), 5 FROM stg_stoppoints
UNION ALL SELECT 'fct_arrivals', 'table', count(*), 15 FROM fct_arrivals
UNION ALL SELECT 'dim_lines', 'table', count(*), 2 FROM dim_lines
UNION ALL SELECT 'dim_stoppoints', 'table', count(*), 4 FROM dim_stoppoints
UNION ALL SELECT 'busiest_stations', 'table', count(*), 2 FROM busiest_stations
UNION ALL SELECT 'active_stops', 'table', count(*), 2 FROM active_stops
UNION ALL SELECT 'time_to_station', 'table', count(*), 3 FROM time_to_station
UNION ALL SELECT 'line_delays', 'table', count(*), 2 FROM line_delays
