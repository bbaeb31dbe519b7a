-- The history plus every good landed line.
-- uses: raw_arrivals, good_arrivals
SELECT * FROM raw_arrivals
UNION ALL
SELECT * EXCLUDE (source) FROM good_arrivals WHERE source.origin = 'file'
