-- Stops with several different raw rows, and the greatest distance of one from the staged position.
-- uses: stg_stoppoints
SELECT naptan_id, count(*) AS n_versions, count(DISTINCT commonName) AS n_names,
       max(2 * 6371000 * asin(sqrt(least(1, abs(sin(radians(lat - latitude) / 2) ** 2
           + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lon - longitude) / 2) ** 2)))))
           FILTER (abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
                   AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0))
           AS farthest_m
FROM (SELECT DISTINCT * FROM stoppoints_dim) JOIN stg_stoppoints ON naptan_id = naptanId
GROUP BY naptan_id HAVING count(*) > 1
