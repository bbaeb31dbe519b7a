-- Whole minutes from each vehicle report to the expected arrival.
-- uses: fct_arrivals
SELECT trip_id, timing_source, expected_arrival,
       date_sub('minute', timing_source, expected_arrival) AS minutes_to_arrival
FROM fct_arrivals
