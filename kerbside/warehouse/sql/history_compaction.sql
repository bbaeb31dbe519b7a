-- Each day's rows with and without exact copies.
-- uses: raw_arrivals
SELECT timestamp::DATE AS feed_day, count(*) AS rows_before, count(DISTINCT a) AS rows_after,
       count(DISTINCT id) AS n_predictions
FROM raw_arrivals AS a GROUP BY feed_day
