-- Delays by the severity in force at each call.
-- uses: stop_calls, line_status_history
SELECT line_id, status_severity, count(*) AS n_calls, count(DISTINCT naptan_id) AS n_stops,
       avg(delay_seconds) AS avg_delay_seconds,
       max(if(status_severity = 10, avg(delay_seconds), NULL)) OVER (PARTITION BY line_id) AS good_delay_seconds
FROM stop_calls JOIN line_status_history USING (line_id)
WHERE n_readings >= 2 AND valid_from <= arrived_at AND arrived_at < coalesce(valid_to, 'infinity')
GROUP BY line_id, status_severity
