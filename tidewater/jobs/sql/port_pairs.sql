-- uses: silver_enriched, build_ports
-- Each record with every (name match, code match) candidate pair, ranked per row id.
SELECT e.*,
       p1.country_code AS p1_cc, p1.location_code AS p1_lc, p1.port_name AS p1_name,
       p1.latitude_destination AS p1_lat, p1.longitude_destination AS p1_lon,
       p2.country_code AS p2_cc, p2.location_code AS p2_lc, p2.port_name AS p2_name,
       p2.latitude_destination AS p2_lat, p2.longitude_destination AS p2_lon,
       row_number() OVER (PARTITION BY e.unique_row_id
         ORDER BY p1.country_code NULLS LAST, p1.location_code NULLS LAST,
                  p2.country_code NULLS LAST, p2.location_code NULLS LAST,
                  e.imo_number NULLS LAST, e.name NULLS LAST) AS pick
FROM silver_enriched e
LEFT JOIN build_ports p1 ON e.destination_clean = p1.port_name AND e.destination_clean <> ''
LEFT JOIN build_ports p2 ON e.dest_country_guess = p2.country_code AND e.dest_loc_guess = p2.location_code
