-- uses: gold_current_state
SELECT 'gold' AS table_name, 'unique_row_id' AS column_name, unique_row_id AS value, count(*) AS occurrences
FROM gold_current_state WHERE unique_row_id IS NOT NULL GROUP BY unique_row_id HAVING count(*) > 1
UNION ALL
SELECT 'mid_countries', 'mid', CAST(mid AS VARCHAR), count(*)
FROM mid_countries WHERE mid IS NOT NULL GROUP BY mid HAVING count(*) > 1
