-- Records per feed and poll.
-- uses: fill_defaults, default_reason, publish_stop_points
SELECT 'arrivals' AS feed, poll_id, count(*) AS n_rows FROM fill_defaults GROUP BY poll_id
UNION ALL
SELECT 'status', poll_id, count(*) FROM default_reason GROUP BY poll_id
UNION ALL
SELECT 'stops', poll_id, count(*) FROM publish_stop_points GROUP BY poll_id
