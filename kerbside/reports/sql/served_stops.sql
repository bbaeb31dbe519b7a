-- The staged arrivals of each line at each stop.
-- uses: stg_arrivals
SELECT line_id, naptan_id, count(*) AS num_arrivals, max(expected_arrival) AS last_expected
FROM stg_arrivals WHERE line_id <> '' AND naptan_id <> '' GROUP BY ALL
