-- The ten station names with the most arrivals.
-- uses: fct_arrivals
SELECT station_name, count(*) AS num_arrivals FROM fct_arrivals GROUP BY ALL
ORDER BY num_arrivals DESC, station_name NULLS FIRST LIMIT 10
