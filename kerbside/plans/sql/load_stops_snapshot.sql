-- The good landed lines, or the old table if there are none.
-- uses: good_stops
WITH loaded AS (SELECT * EXCLUDE (source) FROM good_stops WHERE source.origin = 'file')
SELECT * FROM loaded
UNION ALL
SELECT * FROM stoppoints_dim WHERE NOT EXISTS (SELECT 1 FROM loaded)
