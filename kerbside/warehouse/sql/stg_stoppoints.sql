-- One row of each stop.
SELECT naptanId AS naptan_id, commonName AS common_name, lat AS latitude, lon AS longitude, placeType AS place_type
FROM stoppoints_dim
QUALIFY row_number() OVER (
    PARTITION BY naptanId ORDER BY commonName NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, placeType NULLS FIRST
) = 1
