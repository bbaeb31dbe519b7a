-- Different located stops at most 400 metres apart. A band of 0.01 degrees of latitude is wider than that.
-- uses: stg_stoppoints
WITH located AS (
    SELECT *, floor(latitude * 100) AS band FROM stg_stoppoints
    WHERE naptan_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
)
SELECT a.naptan_id, b.naptan_id AS neighbour_id,
       2 * 6371000 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
       ))) AS distance_m
FROM (SELECT *, band + unnest([-1, 0, 1]) AS near_band FROM located) AS a JOIN located AS b ON b.band = a.near_band
WHERE a.naptan_id <> b.naptan_id AND distance_m <= 400
