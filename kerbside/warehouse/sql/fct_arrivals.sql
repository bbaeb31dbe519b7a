-- Each staged arrival with its line's latest status.
-- uses: stg_arrivals, stg_line_status
SELECT trip_id, operation_type, vehicle_id, station_name, platform_name, direction, destination_name, bearing,
       timing_source, expected_arrival, time_to_station, status_severity, severity_description, reason, created_at
FROM stg_arrivals JOIN stg_line_status USING (line_id)
