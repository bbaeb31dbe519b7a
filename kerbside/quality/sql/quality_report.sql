-- The failures of each declared check.
-- uses: stg_arrivals, stg_line_status, stg_stoppoints, fct_arrivals, dim_lines
-- uses: dim_stoppoints, busiest_stations, time_to_station, active_stops
WITH primary_keys (model, column_name, n_repeated, n_null) AS (
    SELECT 'stg_arrivals', 'trip_id', count(trip_id) FILTER (n > 1), sum(n) FILTER (trip_id IS NULL)
    FROM (SELECT trip_id, count(*) AS n FROM stg_arrivals GROUP BY trip_id)
    UNION ALL
    SELECT 'stg_line_status', 'line_id', count(line_id) FILTER (n > 1), sum(n) FILTER (line_id IS NULL)
    FROM (SELECT line_id, count(*) AS n FROM stg_line_status GROUP BY line_id)
    UNION ALL
    SELECT 'stg_stoppoints', 'naptan_id', count(naptan_id) FILTER (n > 1), sum(n) FILTER (naptan_id IS NULL)
    FROM (SELECT naptan_id, count(*) AS n FROM stg_stoppoints GROUP BY naptan_id)
    UNION ALL
    SELECT 'fct_arrivals', 'trip_id', count(trip_id) FILTER (n > 1), sum(n) FILTER (trip_id IS NULL)
    FROM (SELECT trip_id, count(*) AS n FROM fct_arrivals GROUP BY trip_id)
    UNION ALL
    SELECT 'dim_lines', 'line_id', count(line_id) FILTER (n > 1), sum(n) FILTER (line_id IS NULL)
    FROM (SELECT line_id, count(*) AS n FROM dim_lines GROUP BY line_id)
    UNION ALL
    SELECT 'dim_stoppoints', 'naptan_id', count(naptan_id) FILTER (n > 1), sum(n) FILTER (naptan_id IS NULL)
    FROM (SELECT naptan_id, count(*) AS n FROM dim_stoppoints GROUP BY naptan_id)
    UNION ALL
    SELECT 'busiest_stations', 'station_name', count(station_name) FILTER (n > 1), sum(n) FILTER (station_name IS NULL)
    FROM (SELECT station_name, count(*) AS n FROM busiest_stations GROUP BY station_name)
    UNION ALL
    SELECT 'time_to_station', 'trip_id', count(trip_id) FILTER (n > 1), sum(n) FILTER (trip_id IS NULL)
    FROM (SELECT trip_id, count(*) AS n FROM time_to_station GROUP BY trip_id)
    UNION ALL
    SELECT 'active_stops', 'naptan_id', count(naptan_id) FILTER (n > 1), sum(n) FILTER (naptan_id IS NULL)
    FROM (SELECT naptan_id, count(*) AS n FROM active_stops GROUP BY naptan_id)
), results (model, column_name, check_name, failures) AS (
    SELECT model, column_name, 'unique', n_repeated FROM primary_keys
    UNION ALL
    SELECT model, column_name, 'not_null', coalesce(n_null, 0)::BIGINT FROM primary_keys
    UNION ALL
    SELECT 'dim_lines', 'line_name', 'not_null', count(*) FROM dim_lines WHERE line_name IS NULL
    UNION ALL
    SELECT 'stg_arrivals', 'direction', 'accepted_values', count(DISTINCT direction)
    FROM stg_arrivals WHERE direction NOT IN ('inbound', 'outbound')
    UNION ALL
    SELECT 'stg_arrivals', 'mode_name', 'accepted_values', count(DISTINCT mode_name)
    FROM stg_arrivals WHERE mode_name <> 'bus'
)
SELECT *, failures = 0 AS passed FROM results
