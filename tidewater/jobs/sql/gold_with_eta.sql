-- uses: silver
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY extracted_at DESC, unique_row_id DESC) AS rn
    FROM silver WHERE eta_timestamp IS NOT NULL) WHERE rn = 1
), cosines AS (
  SELECT *, cos(radians(latitude)) * cos(radians(latitude_destination))
            * cos(radians(longitude_destination) - radians(longitude))
            + sin(radians(latitude)) * sin(radians(latitude_destination)) AS x
  FROM latest
)
SELECT DISTINCT unique_row_id, user_id, name, imo_number, latitude, longitude,
       speed_over_ground AS speed_over_ground_knots, speed_over_ground * 1.852 AS speed_over_ground_kmh,
       course_over_ground AS course_over_ground_degrees, navigation_status,
       dimension_length AS dimension_length_meters, dimension_width AS dimension_width_meters,
       CAST(eta_timestamp AS DATE) AS eta_date, type, extracted_at,
       upper(vessel_description) AS vessel_description, flag_country AS vessel_flag_country,
       destination_country AS destination_country_code, country_name AS destination_country,
       matched_port AS port_name, latitude_destination, longitude_destination,
       CASE WHEN x IS NULL THEN NULL ELSE 6371 * acos(CASE WHEN x > 1 THEN 1 WHEN x < -1 THEN -1 ELSE x END) END
         AS distance_to_destination_kilometers
FROM cosines
