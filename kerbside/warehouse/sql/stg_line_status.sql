-- The latest status of each line.
-- uses: raw_statuses
SELECT id AS line_id, name AS line_name, modeName AS mode_name, statusSeverity AS status_severity,
       statusSeverityDescription AS severity_description, reason, created AS created_at
FROM raw_statuses
QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    created DESC NULLS LAST, statusSeverity NULLS LAST,
    name NULLS FIRST, modeName NULLS FIRST, statusSeverityDescription NULLS FIRST, reason NULLS FIRST
) = 1
