-- uses: bronze_wide
SELECT UserID AS user_id, 'latitude' AS column_name, Latitude AS value FROM bronze_wide
WHERE Latitude IS NOT NULL AND Latitude NOT BETWEEN -90 AND 90
UNION ALL
SELECT UserID, 'longitude', Longitude FROM bronze_wide WHERE Longitude IS NOT NULL AND Longitude NOT BETWEEN -180 AND 180
UNION ALL
SELECT UserID, 'speed_over_ground', Sog FROM bronze_wide WHERE Sog IS NOT NULL AND Sog NOT BETWEEN 0 AND 300
