-- uses: raw_latest
SELECT * EXCLUDE (unique_row_id) FROM raw_latest
