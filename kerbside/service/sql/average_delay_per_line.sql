-- Each line's daily delays.
-- uses: stop_calls
SELECT line_id, arrived_at::DATE AS service_day, count(*) AS n_calls, avg(delay_seconds) AS avg_delay_seconds,
       list_sort(list(delay_seconds))[(count(*) * 90 + 99) // 100] AS p90_delay_seconds,
       max(delay_seconds) AS max_delay_seconds
FROM stop_calls WHERE n_readings >= 2 GROUP BY ALL
