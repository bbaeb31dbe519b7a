-- The staged stops with the last landed line of each stop laid over them.
-- uses: stg_stoppoints, good_stops
WITH landed AS (
    SELECT naptanId AS naptan_id, commonName AS common_name, lat AS latitude, lon AS longitude,
           placeType AS place_type
    FROM good_stops
    WHERE source.origin = 'file' AND naptanId IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY naptanId ORDER BY source.landed_at DESC, source.file_path DESC, source.line_no DESC) = 1
), changed AS (
    SELECT * FROM landed EXCEPT SELECT * FROM stg_stoppoints
)
SELECT changed.*, if(stored.naptan_id IS NULL, 'insert', 'update') AS change_type
FROM changed LEFT JOIN stg_stoppoints AS stored ON changed.naptan_id = stored.naptan_id
UNION ALL
SELECT *, 'none' FROM stg_stoppoints ANTI JOIN changed USING (naptan_id) WHERE naptan_id IS NOT NULL
