-- The non-blank lines of every landed file, numbered from 1.
-- uses: raw_files
SELECT * EXCLUDE (file_text, texts), unnest(texts) AS line_text, generate_subscripts(texts, 1)::INT AS line_no
FROM (SELECT *, [text FOR text IN string_split(file_text, chr(10)) IF regexp_matches(text, '\S')] AS texts
      FROM raw_files)
