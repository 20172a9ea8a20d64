SELECT ImoNumber AS imo_number, count(DISTINCT UserID) AS vessel_count,
       list_sort(list(DISTINCT UserID)) AS user_ids
FROM raw_vessel_records
WHERE UserID IS NOT NULL AND ImoNumber IS NOT NULL AND ImoNumber <> 0
GROUP BY ImoNumber HAVING count(DISTINCT UserID) >= 2
