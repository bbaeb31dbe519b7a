-- Neighbouring times of a line that lie more than 400 and at most 3600 seconds apart.
-- uses: raw_arrivals
SELECT lineId AS line_id, lag(timestamp) OVER (PARTITION BY lineId ORDER BY timestamp) AS gap_start,
       timestamp AS gap_end, date_sub('second', gap_start, gap_end) AS gap_seconds
FROM (SELECT DISTINCT lineId, timestamp FROM raw_arrivals WHERE timestamp IS NOT NULL AND lineId <> '')
QUALIFY epoch_us(gap_end) - epoch_us(gap_start) BETWEEN 400000001 AND 3600000000
