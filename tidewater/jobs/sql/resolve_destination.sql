-- uses: port_pairs
SELECT x.unique_row_id, x.destination_clean, coalesce(x.p1_cc, x.p2_cc) AS destination_country,
       c.country_name, coalesce(x.p1_name, x.p2_name) AS matched_port,
       coalesce(x.p1_lat, x.p2_lat) AS latitude_destination,
       coalesce(x.p1_lon, x.p2_lon) AS longitude_destination
FROM port_pairs x LEFT JOIN country_codes c ON x.p1_cc = c.country_code
WHERE x.pick = 1
