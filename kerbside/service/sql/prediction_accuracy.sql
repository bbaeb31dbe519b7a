-- The error of each call's earlier readings, by line and horizon.
-- uses: readings, stop_calls
WITH errors AS (
    SELECT line_id, least(timeToStation // 300 * 5, 30)::INT AS horizon_minutes,
           date_sub('second', date_trunc('second', expectedArrival), arrived_at) AS seconds
    FROM stop_calls AS c JOIN readings AS r ON r.id = c.call_id
    WHERE reading_no < r.n_readings AND timeToStation >= 0
)
SELECT line_id, horizon_minutes, count(*) AS n_readings, avg(seconds) AS bias_seconds,
       avg(abs(seconds)) AS mae_seconds, avg((abs(seconds) <= 60)::INT) AS share_within_minute
FROM errors GROUP BY ALL
