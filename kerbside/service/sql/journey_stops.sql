-- Each journey with the list of its stops.
-- uses: stop_calls
WITH gaps AS (
    SELECT *, coalesce(date_sub('second', lag(arrived_at) OVER working, arrived_at) > 1800, true) AS is_start
    FROM stop_calls
    WINDOW working AS (PARTITION BY vehicle_id, line_id, journey_no ORDER BY arrived_at, call_id)
), numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY vehicle_id, line_id, journey_no ORDER BY arrived_at, call_id) AS n
    FROM gaps
)
SELECT vehicle_id, line_id, journey_no, min(arrived_at) AS started_at, max(arrived_at) AS ended_at,
       first(direction ORDER BY arrived_at, call_id) AS direction,
       list(naptan_id ORDER BY arrived_at, call_id) AS stops
FROM numbered GROUP BY vehicle_id, line_id, journey_no, n
