-- Directions and modes outside their lists.
-- uses: stg_arrivals
SELECT 'direction' AS column_name, direction AS bad_value, count(*) AS n_records
FROM stg_arrivals WHERE direction NOT IN ('inbound', 'outbound') GROUP BY direction
UNION ALL
SELECT 'mode_name', mode_name, count(*) FROM stg_arrivals WHERE mode_name <> 'bus' GROUP BY mode_name
