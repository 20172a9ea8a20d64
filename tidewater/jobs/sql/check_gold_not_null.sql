-- uses: gold_current_state
SELECT 'unique_row_id' AS column_name, user_id, unique_row_id FROM gold_current_state WHERE unique_row_id IS NULL
UNION ALL
SELECT 'user_id' AS column_name, user_id, unique_row_id FROM gold_current_state WHERE user_id IS NULL
