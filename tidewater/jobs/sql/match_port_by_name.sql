-- uses: silver_enriched, build_ports
SELECT e.unique_row_id, e.destination_clean, p.port_name, p.country_code, p.location_code,
       p.latitude_destination, p.longitude_destination
FROM silver_enriched e
LEFT JOIN build_ports p ON e.destination_clean = p.port_name AND e.destination_clean <> ''
