-- Newest usable value of every field of a vessel, whichever record holds it.
SELECT r.*, t.vessel_group AS ship_group, f.country AS flag_country
FROM (
  SELECT UserID AS user_id,
         last(trim(replace(Name, '@', ''), ' ') ORDER BY source_file_modified, extracted_at, raw_id)
           FILTER (WHERE trim(replace(Name, '@', ''), ' ') <> '') AS name,
         last(trim(replace(CallSign, '@', ''), ' ') ORDER BY source_file_modified, extracted_at, raw_id)
           FILTER (WHERE trim(replace(CallSign, '@', ''), ' ') <> '') AS call_sign,
         last(ImoNumber ORDER BY source_file_modified, extracted_at, raw_id) FILTER (WHERE ImoNumber <> 0) AS imo_number,
         last("Type" ORDER BY source_file_modified, extracted_at, raw_id) FILTER (WHERE "Type" <> 0) AS type,
         last((Dimension.A + Dimension.B)::INT ORDER BY source_file_modified, extracted_at, raw_id)
           FILTER (WHERE Dimension.A + Dimension.B > 0) AS length_meters,
         last((Dimension.C + Dimension.D)::INT ORDER BY source_file_modified, extracted_at, raw_id)
           FILTER (WHERE Dimension.C + Dimension.D > 0) AS width_meters,
         min(source_file_modified) AS first_seen, max(source_file_modified) AS last_seen
  FROM raw_vessel_records WHERE UserID IS NOT NULL GROUP BY UserID
) r
LEFT JOIN ship_types t ON t.vessel_type = r.type
LEFT JOIN (SELECT DISTINCT mid, country FROM mid_countries) f ON f.mid::VARCHAR = left(r.user_id::VARCHAR, 3)
