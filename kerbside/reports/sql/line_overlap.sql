-- Lines with stops in common.
-- uses: served_stops
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY line_id) AS n_stops FROM served_stops)
SELECT a.line_id AS line_a, b.line_id AS line_b, count(*) AS n_shared, a.n_stops AS stops_a, b.n_stops AS stops_b,
       count(*) / (a.n_stops + b.n_stops - count(*)) AS similarity
FROM sized AS a JOIN sized AS b ON a.naptan_id = b.naptan_id AND a.line_id < b.line_id
GROUP BY a.line_id, b.line_id, a.n_stops, b.n_stops
