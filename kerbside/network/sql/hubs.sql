-- The stops with calls of at least three lines.
-- uses: stop_calls
SELECT naptan_id FROM stop_calls GROUP BY naptan_id HAVING count(DISTINCT line_id) >= 3
