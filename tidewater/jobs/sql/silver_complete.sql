-- uses: bronze_wide, build_ports
WITH kept AS (
  SELECT unique_row_id, UserID AS user_id, Name AS name, Destination AS destination, Type AS type,
         NavigationalStatus AS navigational_status,
         CAST(substr(CAST(UserID AS VARCHAR), 1, 3) AS INTEGER) AS mid,
         nullif(Eta.Month, 0) AS m, nullif(Eta.Day, 0) AS d, nullif(Eta.Hour, 25) AS h, nullif(Eta.Minute, 60) AS mi,
         upper(trim(Destination, ' ')) AS destination_clean,
         split_part(upper(trim(Destination, ' ')), ' ', 1) AS g1,
         split_part(upper(trim(Destination, ' ')), ' ', 2) AS g2
  FROM bronze_wide
  WHERE Name IS NOT NULL AND Eta IS NOT NULL AND Destination IS NOT NULL AND Eta.Hour BETWEEN 0 AND 24
)
SELECT k.unique_row_id, k.user_id, k.name, k.destination,
  CASE
    WHEN m IS NULL OR d IS NULL OR h IS NULL OR mi IS NULL THEN NULL
    WHEN mi NOT BETWEEN 0 AND 59 THEN NULL
    WHEN m NOT BETWEEN 1 AND 12 THEN NULL
    WHEN d < 1 OR d > day(last_day(make_date(2024, m, 1))) THEN NULL
    WHEN h = 24 AND mi = 0 THEN make_timestamp(2024, m, d, 0, 0, 0) + INTERVAL 1 DAY
    WHEN h BETWEEN 0 AND 23 THEN make_timestamp(2024, m, d, h, mi, 0)
  END AS eta_timestamp,
  t.vessel_group AS vessel_description, mc.country AS flag_country, n.description AS navigation_status,
  coalesce(p1.country_code, p2.country_code) AS destination_country, c.country_name,
  coalesce(p1.port_name, p2.port_name) AS matched_port,
  coalesce(p1.latitude_destination, p2.latitude_destination) AS latitude_destination,
  coalesce(p1.longitude_destination, p2.longitude_destination) AS longitude_destination
FROM kept k
LEFT JOIN ship_types t ON k.type = t.vessel_type
LEFT JOIN (SELECT DISTINCT mid, country FROM mid_countries) mc ON k.mid = mc.mid
LEFT JOIN nav_statuses n ON k.navigational_status = n.navigation_status
LEFT JOIN build_ports p1 ON k.destination_clean = p1.port_name
LEFT JOIN build_ports p2 ON k.g1 = p2.country_code AND k.g2 = p2.location_code
LEFT JOIN country_codes c ON p1.country_code = c.country_code
