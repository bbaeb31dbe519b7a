-- Runs of a line's versions with one severity.
-- uses: raw_statuses
WITH versions AS (
    SELECT id AS line_id, created, min(statusSeverity) AS status_severity
    FROM raw_statuses WHERE id IS NOT NULL AND created IS NOT NULL AND statusSeverity IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY created)
              - row_number() OVER (PARTITION BY line_id, status_severity ORDER BY created) AS run
    FROM versions
)
SELECT line_id, min(created) AS valid_from,
       lead(min(created)) OVER (PARTITION BY line_id ORDER BY min(created)) AS valid_to,
       status_severity, count(*) AS n_versions
FROM numbered GROUP BY line_id, status_severity, run
