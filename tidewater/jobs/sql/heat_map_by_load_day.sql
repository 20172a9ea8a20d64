-- uses: daily_vessel_state
SELECT day, CAST(round_even(latitude / 0.1, 0) AS BIGINT) AS lat_cell,
       CAST(round_even(longitude / 0.1, 0) AS BIGINT) AS lon_cell, count(*) AS vessel_count
FROM daily_vessel_state
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY 1, 2, 3
