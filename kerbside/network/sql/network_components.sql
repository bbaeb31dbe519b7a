-- Each stop's id spreads along segments, in both directions, to stops with larger ids.
-- uses: stop_calls, hops
WITH RECURSIVE links (a, b) AS (
    SELECT DISTINCT unnest([from_stop, to_stop]), unnest([to_stop, from_stop]) FROM hops
), reach (naptan_id, origin) AS (
    SELECT naptan_id, naptan_id FROM stop_calls
    UNION
    SELECT b, origin FROM reach JOIN links ON a = naptan_id WHERE origin < b
)
SELECT naptan_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reach GROUP BY naptan_id
