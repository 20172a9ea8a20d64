SELECT UserID AS user_id, ImoNumber AS imo_number, Name AS name, CallSign AS call_sign, Type AS type,
       CAST(coalesce(Dimension.A, 0) + coalesce(Dimension.B, 0) AS INTEGER) AS dimension_length,
       CAST(coalesce(Dimension.C, 0) + coalesce(Dimension.D, 0) AS INTEGER) AS dimension_width,
       extracted_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY ImoNumber ORDER BY extracted_at DESC, raw_id DESC) AS rn
  FROM raw_vessel_records WHERE UserID IS NOT NULL
) WHERE rn = 1
