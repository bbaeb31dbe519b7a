-- Each stop's three nearest others.
-- uses: walkable_pairs
SELECT naptan_id, (row_number() OVER (PARTITION BY naptan_id ORDER BY distance_m, neighbour_id))::INT AS nearness,
       neighbour_id, distance_m
FROM walkable_pairs QUALIFY nearness <= 3
