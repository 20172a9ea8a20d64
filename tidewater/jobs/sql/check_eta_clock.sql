-- uses: bronze_destinations
SELECT user_id, eta.Hour AS eta_hour, eta.Minute AS eta_minute FROM bronze_destinations
WHERE (eta.Hour IS NOT NULL AND eta.Hour NOT BETWEEN 0 AND 23)
   OR (eta.Minute IS NOT NULL AND eta.Minute NOT BETWEEN 0 AND 59)
