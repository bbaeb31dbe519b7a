-- The words of each document that lie in ten consecutive words of a benchmark item, or in all of a shorter one.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), runs AS (
    SELECT doc_id, item_id, n_words, place, list(word) OVER ten AS run
    FROM (SELECT doc_id, item_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM texts)
    WINDOW ten AS (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), windows AS (
    SELECT item_id::VARCHAR AS item, run FROM runs WHERE item_id IS NOT NULL AND len(run) = least(n_words, 10)
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(run))) AS place
    FROM (SELECT doc_id, place, run[:unnest((SELECT list(DISTINCT len(run)) FROM windows))] AS run FROM runs)
    JOIN windows USING (run)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
