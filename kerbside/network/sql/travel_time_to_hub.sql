-- Each stop's best ride to a hub, improved until nothing changes.
-- uses: stop_calls, segment_run_times, hubs
WITH RECURSIVE best (naptan_id, ride) USING KEY (naptan_id) AS (
    SELECT naptan_id, {seconds: 0::BIGINT, hub: naptan_id} FROM hubs
    UNION ALL
    SELECT offer.from_stop, min(offer.ride)
    FROM (SELECT from_stop, {seconds: ride.seconds + median_seconds, hub: ride.hub} AS ride
          FROM best JOIN segment_run_times ON to_stop = naptan_id) AS offer
    LEFT JOIN recurring.best AS known ON known.naptan_id = offer.from_stop
    WHERE known.naptan_id IS NULL OR offer.ride < known.ride
    GROUP BY offer.from_stop
)
SELECT naptan_id, ride.hub AS hub_id, ride.seconds AS travel_seconds
FROM (SELECT DISTINCT naptan_id FROM stop_calls) LEFT JOIN best USING (naptan_id)
