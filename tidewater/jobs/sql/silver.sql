-- uses: port_pairs
SELECT x.unique_row_id, x.user_id, x.name, x.latitude, x.longitude, x.speed_over_ground,
       x.course_over_ground, n.description AS navigation_status, x.dimension_length,
       x.dimension_width, x.eta_timestamp, x.type, x.imo_number, x.vessel_description,
       x.flag_country, coalesce(x.p1_cc, x.p2_cc) AS destination_country, c.country_name,
       coalesce(x.p1_name, x.p2_name) AS matched_port,
       coalesce(x.p1_lat, x.p2_lat) AS latitude_destination,
       coalesce(x.p1_lon, x.p2_lon) AS longitude_destination, x.extracted_at
FROM port_pairs x
LEFT JOIN country_codes c ON x.p1_cc = c.country_code
LEFT JOIN nav_statuses n ON x.navigational_status = n.navigation_status
WHERE x.pick = 1
