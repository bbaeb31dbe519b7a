-- Each journey's ends and running time.
-- uses: journey_stops
SELECT * EXCLUDE (stops), stops[1] AS first_stop, stops[-1] AS last_stop, len(stops) AS n_calls,
       date_sub('second', started_at, ended_at) AS run_seconds
FROM journey_stops
