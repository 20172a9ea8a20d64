-- uses: bronze_positions
SELECT extracted_at, user_id, imo_number, CAST(latitude AS DOUBLE) AS latitude,
       CAST(longitude AS DOUBLE) AS longitude, CAST(speed_over_ground AS DOUBLE) AS speed_over_ground,
       CAST(course_over_ground AS DOUBLE) AS course_over_ground
FROM bronze_positions
