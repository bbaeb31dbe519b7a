-- Every element of every body that is a JSON array.
-- uses: raw_responses
SELECT * EXCLUDE (body, elements), unnest(elements) AS element, (generate_subscripts(elements, 1) - 1)::INT AS pos
FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS elements FROM raw_responses)
