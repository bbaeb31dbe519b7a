-- Predictions due within two hours of a disruption report on their line.
-- uses: raw_arrivals, raw_statuses
SELECT DISTINCT report.id AS line_id, created AS reported_at, a.id AS prediction_id
FROM (SELECT DISTINCT id, created FROM raw_statuses WHERE statusSeverity = 0) AS report
JOIN raw_arrivals AS a ON a.lineId = report.id
WHERE a.id IS NOT NULL AND expectedArrival >= created AND expectedArrival < created + INTERVAL 7200 SECOND
