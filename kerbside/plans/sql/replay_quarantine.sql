-- The landed arrival lines with values that do not convert, as records without those values.
-- uses: typed_arrivals
SELECT source.file_path AS file_path, source.line_no AS line_no, failed_fields AS cleared_fields,
       * EXCLUDE (source, failed_fields)
FROM typed_arrivals
WHERE source.origin = 'file' AND failed_fields IS NOT NULL
