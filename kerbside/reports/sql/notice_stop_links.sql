-- Each notice with the stops of its line that have a name whose words follow one another in its reason.
-- uses: raw_statuses, served_stops, stg_stoppoints
WITH notices AS (
    SELECT DISTINCT id AS line_id, created AS created_at, statusSeverity AS status_severity, reason
    FROM raw_statuses
    WHERE created IS NOT NULL AND statusSeverity IS NOT NULL AND reason NOT IN ('', 'No disruptions')
), worded AS (
    SELECT text, upper(replace(array_to_string(regexp_extract_all(text, '[\pL\pM\p{Nd}]+'), ' '), 'ß', 'ss')) AS words
    FROM (SELECT reason AS text FROM notices UNION SELECT commonName FROM stoppoints_dim)
)
SELECT DISTINCT notices.*, naptan_id, latitude, longitude
FROM notices
JOIN served_stops USING (line_id)
JOIN stg_stoppoints USING (naptan_id)
JOIN stoppoints_dim ON naptanId = naptan_id
JOIN worded AS said ON said.text = reason
JOIN worded AS called ON called.text = commonName
WHERE called.words <> '' AND contains(' ' || said.words || ' ', ' ' || called.words || ' ')
