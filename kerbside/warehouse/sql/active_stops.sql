-- The ten stops with the most arrivals.
-- uses: arrivals_enriched
SELECT naptan_id, count(*) AS num_arrivals FROM arrivals_enriched GROUP BY ALL
ORDER BY num_arrivals DESC, naptan_id LIMIT 10
