-- Neighbouring calls of one working at different stops, 1 to 1800 seconds apart.
-- uses: stop_calls
SELECT call_id, vehicle_id, line_id, lag(naptan_id) OVER working AS from_stop, naptan_id AS to_stop,
       lag(arrived_at) OVER working AS left_at, arrived_at,
       date_sub('second', lag(arrived_at) OVER working, arrived_at) AS run_seconds
FROM stop_calls
WINDOW working AS (PARTITION BY vehicle_id, line_id, journey_no ORDER BY arrived_at, call_id)
QUALIFY from_stop <> to_stop AND run_seconds BETWEEN 1 AND 1800
