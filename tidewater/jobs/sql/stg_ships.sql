-- uses: bronze_ships
SELECT user_id, extracted_at, trim(name, ' ') AS name, CAST(dimension_length AS INTEGER) AS dimension_length,
       CAST(dimension_width AS INTEGER) AS dimension_width, CAST(type AS INTEGER) AS type, imo_number
FROM bronze_ships WHERE name IS NOT NULL
