-- uses: gold_current_state
SELECT eta_date, destination_country, count(DISTINCT unique_row_id) AS total_arrivals
FROM gold_current_state GROUP BY 1, 2
