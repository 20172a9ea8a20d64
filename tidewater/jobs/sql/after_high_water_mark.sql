WITH mark AS (
  SELECT coalesce(max(extracted_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS m
  FROM raw_vessel_records WHERE extracted_at < TIMESTAMPTZ '2024-03-16 00:00:00+00'
)
SELECT raw_id, UserID, extracted_at FROM raw_vessel_records, mark WHERE extracted_at > mark.m
