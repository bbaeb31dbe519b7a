-- The versions whose severity differs from the one before.
-- uses: good_statuses, stg_line_status
WITH reports (line_id, changed_at, severity) AS (
    SELECT id, created, statusSeverity FROM good_statuses WHERE source.origin = 'topic'
    UNION ALL
    SELECT line_id, created_at, status_severity FROM stg_line_status
)
SELECT line_id, changed_at, lag(min(severity)) OVER (PARTITION BY line_id ORDER BY changed_at) AS old_severity,
       min(severity) AS new_severity
FROM reports WHERE line_id IS NOT NULL AND changed_at IS NOT NULL AND severity IS NOT NULL
GROUP BY line_id, changed_at QUALIFY old_severity <> new_severity
