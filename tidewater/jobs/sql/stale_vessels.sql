-- Vessels whose newest record is more than 6 hours older than the newest load, per flag and ship group.
WITH per_vessel AS (
  SELECT UserID AS user_id, max(extracted_at) AS last_seen,
         arg_max(Type, (extracted_at, raw_id)) FILTER (WHERE Type IS NOT NULL) AS type
  FROM raw_vessel_records WHERE UserID IS NOT NULL GROUP BY UserID
), mark AS (SELECT max(extracted_at) AS m FROM raw_vessel_records)
SELECT mc.country AS flag_country, t.vessel_group,
       count(*) AS vessels,
       count(*) FILTER (WHERE p.last_seen < mark.m - INTERVAL 6 HOUR) AS stale_vessels,
       round(100.0 * count(*) FILTER (WHERE p.last_seen < mark.m - INTERVAL 6 HOUR) / count(*), 2) AS stale_percentage
FROM per_vessel p CROSS JOIN mark
LEFT JOIN ship_types t ON p.type = t.vessel_type
LEFT JOIN (SELECT DISTINCT mid, country FROM mid_countries) mc
  ON CAST(substr(CAST(p.user_id AS VARCHAR), 1, 3) AS INTEGER) = mc.mid
GROUP BY 1, 2
