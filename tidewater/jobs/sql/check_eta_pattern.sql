-- uses: bronze_destinations
SELECT user_id, eta.estimatedTime AS estimated_time FROM bronze_destinations
WHERE eta.estimatedTime IS NOT NULL
  AND NOT regexp_matches(eta.estimatedTime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
