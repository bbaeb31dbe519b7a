-- The good landed arrival lines, typed, with their file and place in it.
-- uses: good_arrivals
SELECT source.file_path, source.line_no, * EXCLUDE (source) FROM good_arrivals WHERE source.origin = 'file'
