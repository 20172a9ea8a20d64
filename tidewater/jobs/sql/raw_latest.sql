-- uses: raw_keyed
-- Newest record per vessel (null vessel ids form one group).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY UserID ORDER BY extracted_at DESC, raw_id DESC) AS rn
  FROM raw_keyed
) WHERE rn = 1
