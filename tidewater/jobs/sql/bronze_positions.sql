SELECT UserID AS user_id, Latitude AS latitude, Longitude AS longitude, Sog AS speed_over_ground,
       Cog AS course_over_ground, TrueHeading AS true_heading, "Timestamp" AS time_stamp,
       extracted_at, ImoNumber AS imo_number
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY UserID ORDER BY extracted_at DESC, "Timestamp" DESC NULLS FIRST, raw_id DESC) AS rn
  FROM raw_vessel_records
) WHERE rn = 1
