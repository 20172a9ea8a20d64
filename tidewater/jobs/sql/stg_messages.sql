-- uses: bronze_messages
SELECT unique_row_id, user_id, CAST(substr(CAST(user_id AS VARCHAR), 1, 3) AS INTEGER) AS mid, extracted_at
FROM bronze_messages
