-- Repeated key values.
-- uses: dim_lines
WITH key_values (model, column_name, bad_value) AS (
    SELECT 'arrivals_native', 'id', id FROM arrivals_native
    UNION ALL SELECT 'line_status_native', 'id', id FROM line_status_native
    UNION ALL SELECT 'stoppoints_dim', 'naptanId', naptanId FROM stoppoints_dim
    UNION ALL SELECT 'dim_lines', 'line_id', line_id FROM dim_lines
)
SELECT model, column_name, bad_value, count(*) AS n_records
FROM key_values WHERE bad_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
