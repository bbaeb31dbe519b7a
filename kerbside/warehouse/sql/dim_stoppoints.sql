-- The stops with enriched arrivals.
-- uses: arrivals_enriched
SELECT DISTINCT naptan_id, common_name, latitude, longitude FROM arrivals_enriched
