-- The stops that each stop reaches by walks of up to 200 metres.
-- uses: stg_stoppoints, walkable_pairs
WITH RECURSIVE reach (naptan_id, other) AS (
    SELECT naptan_id, naptan_id FROM stg_stoppoints WHERE naptan_id IS NOT NULL
    UNION
    SELECT reach.naptan_id, neighbour_id
    FROM reach JOIN walkable_pairs AS walk ON walk.naptan_id = other AND distance_m <= 200
)
SELECT naptan_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
