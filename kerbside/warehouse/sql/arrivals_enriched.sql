-- Staged arrivals with a known stop and a line status.
-- uses: stg_arrivals, stg_line_status, stg_stoppoints
SELECT vehicle_id, naptan_id, station_name, line_id, a.line_name, platform_name, direction, status_severity,
       bearing, trip_id, base_version, destination_naptanid, destination_name, trip_timestamp, time_to_station,
       current_location, towards, expected_arrival, time_to_live, a.mode_name, common_name, latitude, longitude
FROM stg_arrivals AS a JOIN stg_stoppoints USING (naptan_id) JOIN stg_line_status USING (line_id)
