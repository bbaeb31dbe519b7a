-- The disrupted lines with arrivals, and the day of their status.
-- uses: disrupted_arrivals
SELECT DISTINCT created_at::DATE::TIMESTAMP AS delay_hour, line_id FROM disrupted_arrivals
