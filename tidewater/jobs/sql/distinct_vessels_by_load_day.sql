-- Exact distinct vessels per load day and 0.1 degree cell (the target of the estimate).
SELECT CAST(timezone('UTC', extracted_at) AS DATE) AS day,
       CAST(round_even(Latitude / 0.1, 0) AS BIGINT) AS lat_cell,
       CAST(round_even(Longitude / 0.1, 0) AS BIGINT) AS lon_cell,
       count(DISTINCT UserID) AS vessels_exact
FROM raw_vessel_records
WHERE UserID IS NOT NULL AND Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180
GROUP BY 1, 2, 3
