-- Located arrivals per map cell and hour of day.
-- uses: arrivals_enriched
SELECT floor(latitude * 100)::INT AS cell_y, floor(longitude * 100)::INT AS cell_x,
       hour(expected_arrival)::INT AS hour_of_day, count(*) AS num_arrivals,
       count(DISTINCT naptan_id) AS n_stops, count(DISTINCT line_id) AS n_lines,
       count(*) FILTER (status_severity = 0) AS n_disrupted
FROM arrivals_enriched
WHERE expected_arrival IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
  AND (latitude <> 0 OR longitude <> 0)
GROUP BY ALL
