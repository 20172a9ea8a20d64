WITH parts AS (
  SELECT raw_id, nullif(Eta.Month, 0) AS eta_month, nullif(Eta.Day, 0) AS eta_day,
         nullif(Eta.Hour, 25) AS eta_hour, nullif(Eta.Minute, 60) AS eta_minute
  FROM raw_vessel_records WHERE Eta IS NOT NULL
)
SELECT *,
  CASE
    WHEN eta_month IS NULL OR eta_day IS NULL OR eta_hour IS NULL OR eta_minute IS NULL THEN NULL
    WHEN eta_minute NOT BETWEEN 0 AND 59 THEN NULL
    WHEN eta_month NOT BETWEEN 1 AND 12 THEN NULL
    WHEN eta_day < 1 OR eta_day > day(last_day(make_date(2024, eta_month, 1))) THEN NULL
    WHEN eta_hour = 24 AND eta_minute = 0 THEN make_timestamp(2024, eta_month, eta_day, 0, 0, 0) + INTERVAL 1 DAY
    WHEN eta_hour BETWEEN 0 AND 23 THEN make_timestamp(2024, eta_month, eta_day, eta_hour, eta_minute, 0)
  END AS eta_timestamp
FROM parts
