-- uses: stg_joins
SELECT j.*, t.vessel_group AS vessel_description, c.country AS flag_country,
       upper(trim(j.destination, ' ')) AS destination_clean,
       split_part(upper(trim(j.destination, ' ')), ' ', 1) AS dest_country_guess,
       split_part(upper(trim(j.destination, ' ')), ' ', 2) AS dest_loc_guess
FROM stg_joins j
LEFT JOIN ship_types t ON j.type = t.vessel_type
LEFT JOIN (SELECT DISTINCT mid, country FROM mid_countries) c ON j.mid = c.mid
