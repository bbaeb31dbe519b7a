-- Each raw arrival once for every essential column that is NULL in it.
-- uses: raw_arrivals
SELECT 'id' AS column_name, * FROM raw_arrivals WHERE id IS NULL
UNION ALL
SELECT 'naptanId' AS column_name, * FROM raw_arrivals WHERE naptanId IS NULL
UNION ALL
SELECT 'lineId' AS column_name, * FROM raw_arrivals WHERE lineId IS NULL
UNION ALL
SELECT 'timing_source' AS column_name, * FROM raw_arrivals WHERE timing_source IS NULL
UNION ALL
SELECT 'timing_read' AS column_name, * FROM raw_arrivals WHERE timing_read IS NULL
