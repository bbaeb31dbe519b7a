-- Exact quantiles of the lag of each stage, per day.
-- uses: raw_arrivals
WITH lags AS (
    SELECT timestamp::DATE AS feed_day, unnest(['insert', 'read', 'sent', 'received']) AS stage,
           epoch_us(unnest([timing_insert, timing_read, timing_sent, timing_received]))
           - epoch_us(unnest([timing_source, timing_insert, timing_read, timing_sent])) AS micros
    FROM (SELECT DISTINCT * FROM raw_arrivals WHERE timestamp IS NOT NULL)
)
SELECT feed_day, stage, count(*) AS n_lags, count(*) FILTER (micros < 0) AS n_negative,
       list_sort(list(micros))[(count(*) * 50 + 99) // 100] AS p50_micros,
       list_sort(list(micros))[(count(*) * 95 + 99) // 100] AS p95_micros,
       max(micros) AS max_micros
FROM lags WHERE micros IS NOT NULL GROUP BY ALL
