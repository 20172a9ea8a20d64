-- Every raw record with its row id: vessel, '_', UTC load time with a trimmed fraction, '+00'.
SELECT *,
       CAST(UserID AS VARCHAR) || '_' || strftime(timezone('UTC', extracted_at), '%Y-%m-%d %H:%M:%S')
         || regexp_replace(printf('.%06d', epoch_us(extracted_at) % 1000000), '\.?0+$', '')
         || '+00' AS unique_row_id
FROM raw_vessel_records
