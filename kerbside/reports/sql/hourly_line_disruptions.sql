-- The overlap of disrupted periods with each hour.
-- uses: raw_statuses, line_status_history
WITH periods AS (
    SELECT line_id, valid_from, coalesce(valid_to, (SELECT max(created) FROM raw_statuses)) AS valid_until
    FROM line_status_history WHERE status_severity = 0
), hours AS (
    SELECT *, unnest(range(date_trunc('hour', valid_from), valid_until, INTERVAL 1 HOUR)) AS hour_start
    FROM periods WHERE valid_from < valid_until
)
SELECT line_id, hour_start,
       sum(epoch_us(least(valid_until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(valid_from, hour_start)))
           / 1e6 AS disrupted_seconds,
       count(*) AS n_periods
FROM hours GROUP BY ALL
