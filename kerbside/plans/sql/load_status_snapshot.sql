-- The good landed lines, or the old table if there are none.
-- uses: raw_statuses, good_statuses
WITH loaded AS (SELECT * EXCLUDE (source) FROM good_statuses WHERE source.origin = 'file')
SELECT * FROM loaded
UNION ALL
SELECT * FROM raw_statuses WHERE NOT EXISTS (SELECT 1 FROM loaded)
