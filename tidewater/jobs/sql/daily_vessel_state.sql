SELECT day, user_id, raw_id, latitude, longitude, sog FROM (
  SELECT CAST(timezone('UTC', extracted_at) AS DATE) AS day, UserID AS user_id, raw_id,
         Latitude AS latitude, Longitude AS longitude, Sog AS sog,
         row_number() OVER (PARTITION BY UserID, CAST(timezone('UTC', extracted_at) AS DATE)
                            ORDER BY extracted_at DESC, raw_id DESC) AS rn
  FROM raw_vessel_records
  WHERE UserID IS NOT NULL AND Latitude IS NOT NULL AND Longitude IS NOT NULL
) WHERE rn = 1
