-- Every time at which a traveller from a hub can be at a stop, and the earliest of them.
-- uses: hops, hubs
WITH RECURSIVE day_hops AS (
    SELECT *, left_at::DATE AS service_day FROM hops WHERE left_at::DATE = arrived_at::DATE
), visits (service_day, naptan_id, reached_at) AS (
    SELECT service_day, naptan_id, service_day + INTERVAL 7 HOUR
    FROM (SELECT naptan_id, unnest((SELECT list(DISTINCT service_day) FROM day_hops)) AS service_day FROM hubs)
    UNION
    SELECT hop.service_day, to_stop, arrived_at
    FROM visits JOIN day_hops AS hop ON hop.service_day = visits.service_day AND from_stop = naptan_id
    WHERE left_at >= reached_at
)
SELECT service_day, naptan_id, min(reached_at) AS reached_at FROM visits GROUP BY ALL
