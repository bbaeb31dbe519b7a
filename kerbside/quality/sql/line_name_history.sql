-- Runs of days on which a line's commonest name was the same.
-- uses: stg_arrivals
WITH days AS (
    SELECT line_id, trip_timestamp::DATE AS used_on, line_name
    FROM stg_arrivals WHERE line_id <> '' AND line_name <> '' AND trip_timestamp IS NOT NULL
    GROUP BY line_id, used_on, line_name
    QUALIFY row_number() OVER (PARTITION BY line_id, used_on ORDER BY count(*) DESC, line_name) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY used_on)
              - row_number() OVER (PARTITION BY line_id, line_name ORDER BY used_on) AS run
    FROM days
)
SELECT line_id, line_name, min(used_on) AS valid_from,
       lead(min(used_on)) OVER (PARTITION BY line_id ORDER BY min(used_on)) AS valid_to, count(*) AS n_days
FROM numbered GROUP BY line_id, line_name, run
