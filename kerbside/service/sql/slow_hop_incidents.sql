-- Hops far above their segment's median.
-- uses: hops, segment_run_times
WITH usual AS (
    SELECT from_stop, to_stop, median_seconds,
           list_sort(list(abs(run_seconds - median_seconds)))[(count(*) + 1) // 2] AS spread_seconds
    FROM hops JOIN segment_run_times USING (from_stop, to_stop)
    WHERE n_hops >= 5 GROUP BY ALL
)
SELECT call_id, vehicle_id, line_id, from_stop, to_stop, arrived_at, run_seconds, median_seconds, spread_seconds
FROM hops JOIN usual USING (from_stop, to_stop)
WHERE run_seconds - median_seconds > greatest(5 * spread_seconds, 120)
