-- For each call, the wait for the first bus of every other line.
-- uses: stop_calls
WITH connections AS (
    SELECT a.call_id, a.naptan_id, a.line_id AS from_line, b.line_id AS to_line,
           min(date_sub('second', a.arrived_at, b.arrived_at)) AS seconds
    FROM stop_calls AS a JOIN stop_calls AS b ON a.naptan_id = b.naptan_id
    WHERE a.line_id <> b.line_id AND date_sub('second', a.arrived_at, b.arrived_at) BETWEEN 60 AND 1800
    GROUP BY ALL
), totals AS (
    SELECT naptan_id, line_id AS from_line, count(*) AS n_from_calls FROM stop_calls GROUP BY ALL
)
SELECT naptan_id, from_line, to_line, count(*) AS n_connections, n_from_calls,
       avg(seconds) AS avg_wait_seconds, max(seconds) AS max_wait_seconds
FROM connections JOIN totals USING (naptan_id, from_line) GROUP BY ALL
