-- Good arrival messages per line and quarter hour.
-- uses: good_arrivals
SELECT lineId AS line_id, time_bucket(INTERVAL 15 MINUTE, timestamp) AS window_start, count(*) AS n_messages,
       avg(timeToStation) AS avg_wait_seconds, max(timeToStation) AS max_wait_seconds
FROM good_arrivals WHERE source.origin = 'topic' AND timestamp IS NOT NULL GROUP BY ALL
