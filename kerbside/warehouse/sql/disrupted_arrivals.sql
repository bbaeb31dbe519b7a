-- The arrivals of lines that are disrupted now.
-- uses: line_health
SELECT * FROM line_health WHERE status_severity = 0
