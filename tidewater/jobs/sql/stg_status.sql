-- uses: bronze_status
SELECT unique_row_id, user_id, extracted_at, CAST(navigational_status AS INTEGER) AS navigational_status
FROM bronze_status
