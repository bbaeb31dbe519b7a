-- The gaps between a line's calls at a stop.
-- uses: stop_calls
WITH headways AS (
    SELECT *, date_sub('second', lag(arrived_at) OVER at_stop, arrived_at) AS gap
    FROM stop_calls WINDOW at_stop AS (PARTITION BY line_id, direction, naptan_id ORDER BY arrived_at)
)
SELECT line_id, direction, naptan_id, count(*) AS n_headways, avg(gap) AS avg_headway_seconds,
       max(gap) AS max_headway_seconds, sum(gap * gap) / nullif(2 * sum(gap), 0) AS avg_wait_seconds,
       count(*) FILTER (gap < 120) AS n_bunched
FROM headways WHERE gap <= 3600 GROUP BY ALL
