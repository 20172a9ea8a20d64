-- uses: raw_latest
SELECT UserID AS user_id, MessageID AS message_id, generation_id, extracted_at,
       "Timestamp" AS timestamp_raw, AisVersion AS ais_version, source_file_url, raw_id, unique_row_id
FROM raw_latest
