-- The run times of each ordered pair of stops.
-- uses: hops
SELECT from_stop, to_stop, count(*) AS n_hops, count(DISTINCT line_id) AS n_lines, avg(run_seconds) AS avg_seconds,
       list_sort(list(run_seconds))[(count(*) * 50 + 99) // 100] AS median_seconds,
       list_sort(list(run_seconds))[(count(*) * 90 + 99) // 100] AS p90_seconds
FROM hops GROUP BY ALL
