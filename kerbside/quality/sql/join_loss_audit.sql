-- Per line, the staged arrivals without a status or a stop.
-- uses: stg_arrivals, stg_line_status, stg_stoppoints
SELECT a.line_id, count(*) AS n_staged,
       count(*) - count(s.line_id) AS n_without_status,
       count(*) - count(p.naptan_id) AS n_without_stop,
       count(s.line_id || p.naptan_id) AS n_enriched,
       count(DISTINCT a.naptan_id) FILTER (p.naptan_id IS NULL) AS n_unknown_stops
FROM stg_arrivals AS a
LEFT JOIN stg_line_status AS s ON a.line_id = s.line_id
LEFT JOIN stg_stoppoints AS p ON a.naptan_id = p.naptan_id
GROUP BY a.line_id
