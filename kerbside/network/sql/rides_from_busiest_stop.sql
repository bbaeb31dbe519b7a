-- A breadth-first search from the busiest stop, one ride at a time.
-- uses: served_stops
WITH RECURSIVE origin AS (
    SELECT naptan_id FROM served_stops GROUP BY naptan_id ORDER BY sum(num_arrivals) DESC, naptan_id LIMIT 1
), reached (naptan_id, n_rides) USING KEY (naptan_id) AS (
    SELECT naptan_id, 0 FROM origin
    UNION ALL
    SELECT DISTINCT alighting.naptan_id, n_rides + 1
    FROM reached JOIN served_stops AS boarding USING (naptan_id) JOIN served_stops AS alighting USING (line_id)
    WHERE alighting.naptan_id NOT IN (SELECT naptan_id FROM recurring.reached)
)
SELECT naptan_id, (SELECT naptan_id FROM origin) AS origin_id, n_rides
FROM (SELECT DISTINCT naptan_id FROM served_stops) LEFT JOIN reached USING (naptan_id)
