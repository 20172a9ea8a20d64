WITH existing AS (SELECT * FROM raw_vessel_records WHERE extracted_at < TIMESTAMPTZ '2024-03-16 00:00:00+00'),
incoming AS (SELECT * FROM raw_vessel_records WHERE extracted_at >= TIMESTAMPTZ '2024-03-16 00:00:00+00')
SELECT raw_id, UserID, extracted_at FROM existing e
WHERE e.UserID IS NULL OR e.UserID NOT IN (SELECT UserID FROM incoming WHERE UserID IS NOT NULL)
UNION ALL
SELECT raw_id, UserID, extracted_at FROM incoming
