-- The difference between the fact before and after loading the landed files.
-- uses: fct_arrivals, late_data_refresh, load_status_snapshot
WITH statuses AS (
    SELECT id AS line_id, name AS line_name, modeName AS mode_name, statusSeverity AS status_severity,
           statusSeverityDescription AS severity_description, reason, created AS created_at
    FROM load_status_snapshot
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        created DESC NULLS LAST, statusSeverity NULLS LAST,
        name NULLS FIRST, modeName NULLS FIRST, statusSeverityDescription NULLS FIRST, reason NULLS FIRST
    ) = 1
), new_fact AS (
    SELECT trip_id, operation_type, vehicle_id, station_name, platform_name, direction, destination_name, bearing,
           timing_source, expected_arrival, time_to_station, status_severity, severity_description, reason, created_at
    FROM late_data_refresh JOIN statuses USING (line_id)
)
SELECT if(EXISTS (SELECT 1 FROM fct_arrivals AS o WHERE o.trip_id IS NOT DISTINCT FROM n.trip_id),
          'update', 'insert') AS change_type, n.*
FROM (SELECT * FROM new_fact EXCEPT SELECT * FROM fct_arrivals) AS n
UNION ALL
SELECT 'delete', o.* FROM fct_arrivals AS o ANTI JOIN new_fact AS n ON o.trip_id IS NOT DISTINCT FROM n.trip_id
