-- Every staged arrival with its line's latest status, if any.
-- uses: stg_arrivals, stg_line_status
SELECT vehicle_id, naptan_id, direction, destination_name, towards, station_name, platform_name,
       s.line_id, status_severity, severity_description, reason, created_at
FROM stg_arrivals AS a LEFT JOIN stg_line_status AS s ON a.line_id = s.line_id
