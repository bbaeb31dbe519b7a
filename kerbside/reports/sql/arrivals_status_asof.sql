-- Each staged arrival's severity at its time and now.
-- uses: stg_arrivals, stg_line_status, line_status_history
SELECT trip_id, a.line_id, trip_timestamp, h.status_severity AS severity_then, valid_from AS status_since,
       s.status_severity AS severity_now
FROM stg_arrivals AS a
LEFT JOIN line_status_history AS h
    ON h.line_id = a.line_id AND valid_from <= trip_timestamp AND trip_timestamp < coalesce(valid_to, 'infinity')
LEFT JOIN stg_line_status AS s ON s.line_id = a.line_id
