-- Messages per topic and poll.
-- uses: batch_counts
SELECT CASE feed WHEN 'status' THEN 'line-status' WHEN 'stops' THEN 'stoppoints' ELSE feed END AS topic,
       poll_id, n_rows AS n_records
FROM batch_counts
