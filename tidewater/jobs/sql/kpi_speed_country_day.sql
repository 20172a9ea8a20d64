-- uses: gold_current_state
SELECT CAST(timezone('UTC', extracted_at) AS DATE) AS extracted_date, vessel_flag_country,
       avg(speed_over_ground_kmh) AS avg_speed_kmh, max(speed_over_ground_kmh) AS max_speed_kmh,
       min(speed_over_ground_kmh) AS min_speed_kmh, count(DISTINCT unique_row_id) AS vessel_count
FROM gold_current_state GROUP BY 1, 2
