-- uses: silver_enriched, build_ports
SELECT e.destination_clean, count(DISTINCT e.user_id) AS vessels, count(DISTINCT e.unique_row_id) AS records
FROM silver_enriched e
WHERE e.destination_clean IS NOT NULL AND e.destination_clean <> ''
  AND NOT EXISTS (SELECT 1 FROM build_ports p WHERE p.port_name = e.destination_clean)
  AND NOT EXISTS (SELECT 1 FROM build_ports p
                  WHERE p.country_code = e.dest_country_guess AND p.location_code = e.dest_loc_guess)
GROUP BY e.destination_clean
