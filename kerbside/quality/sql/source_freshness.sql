-- The age of each source's newest row on three days.
-- uses: raw_arrivals, raw_statuses
WITH newest AS (
    SELECT 'arrivals_native' AS source_table, max(timing_source) AS max_loaded_at FROM raw_arrivals
    UNION ALL
    SELECT 'line_status_native', max(created) FROM raw_statuses
), checks AS (
    SELECT source_table, unnest(['2026-03-12', '2026-03-14', '2026-03-17'])::TIMESTAMP AS as_of, max_loaded_at
    FROM newest
)
SELECT *, date_sub('second', max_loaded_at, as_of) AS age_seconds,
       CASE WHEN age_seconds <= 172800 THEN 'pass' WHEN age_seconds <= 432000 THEN 'warn' ELSE 'error' END AS freshness
FROM checks
