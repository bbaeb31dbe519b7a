-- The ledger of three-hourly loads: three rows for each run that has a file.
-- uses: raw_files, checked_records
WITH files AS (
    SELECT time_bucket(INTERVAL 3 HOUR, f.landed_at) + INTERVAL 3 HOUR AS run_at, f.topic, f.file_path,
           count(line_no) - count(problem) AS n_good, count(problem) AS n_bad
    FROM raw_files AS f LEFT JOIN checked_records USING (file_path)
    WHERE f.topic IN ('arrivals', 'line-status', 'stoppoints')
    GROUP BY ALL
), slots AS (
    SELECT DISTINCT run_at, unnest(['arrivals', 'line-status', 'stoppoints']) AS topic FROM files
), runs AS (
    SELECT run_at, topic, count(file_path) AS n_files,
           coalesce(sum(n_good), 0)::BIGINT AS n_loaded, coalesce(sum(n_bad), 0)::BIGINT AS n_rejected
    FROM slots LEFT JOIN files USING (run_at, topic)
    GROUP BY ALL
)
SELECT *, CASE topic
    WHEN 'arrivals' THEN (SELECT count(*) FROM arrivals_native) + sum(n_loaded) OVER so_far
    ELSE coalesce(
        last_value(nullif(n_loaded, 0) IGNORE NULLS) OVER so_far,
        if(topic = 'stoppoints', (SELECT count(*) FROM stoppoints_dim), (SELECT count(*) FROM line_status_native)))
    END::BIGINT AS table_rows
FROM runs
WINDOW so_far AS (PARTITION BY topic ORDER BY run_at)
