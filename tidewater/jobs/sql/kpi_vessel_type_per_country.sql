-- uses: gold_current_state
SELECT vessel_flag_country, vessel_description, count(DISTINCT unique_row_id) AS vessel_count
FROM gold_current_state GROUP BY 1, 2
