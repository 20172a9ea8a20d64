-- uses: raw_latest
SELECT UserID AS user_id, Destination AS destination, Eta AS eta,
       CASE WHEN regexp_full_match(Eta.estimatedTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN timezone('UTC', try_strptime(Eta.estimatedTime, '%Y-%m-%d %H:%M:%S')) END
         AS estimated_time_arrival,
       extracted_at, unique_row_id
FROM raw_latest
