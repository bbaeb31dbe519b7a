-- The ids and names of lines with enriched arrivals.
-- uses: arrivals_enriched
SELECT DISTINCT line_id, line_name FROM arrivals_enriched
