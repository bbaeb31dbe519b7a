-- The landed lines that cannot be loaded.
-- uses: checked_records
SELECT file_path, line_no, topic, problem, field_name, line_text
FROM checked_records
WHERE origin = 'file' AND problem IS NOT NULL AND topic IN ('arrivals', 'line-status', 'stoppoints')
